"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are dealt into blocks.  In a block, every dimension has a list of the
candidates sorted by their component.  A query reads all lists from the end that
is best for it, a batch of entries at a time, and scores each candidate it meets
in full.  No candidate further down can score more than the sum of the query's
components times the lists' current entries; when that bound is below the k-th
best score, the search stops.  The best of all blocks are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.vectors import is_finite_vector, matrix

BLOCK_ROWS = 4096
FIRST_DEPTH = 16


class SortedLists:
    """A block of candidates (ascending ids) with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates but ``own``; ties go to the smaller id."""
        n, up = len(self.ids), query >= 0
        used = np.flatnonzero(query)  # a zero component adds nothing to any score
        seen = np.zeros(n, dtype=bool)
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        depth, done = FIRST_DEPTH if len(used) else n, 0
        while True:
            depth = min(depth, n)
            met = np.zeros(n, dtype=bool)
            if depth == n:
                met[:] = True
            else:
                met[self.order[done:depth, used[~up[used]]]] = True
                met[self.order[n - depth:n - done, used[up[used]]]] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            # Reading the whole block in order is faster than picking most of its rows.
            value = self.vectors[new] @ query if 2 * len(new) < n else (self.vectors @ query)[new]
            keep = self.ids[new] != own
            rows, scores = np.concatenate([rows, new[keep]]), np.concatenate([scores, value[keep]])
            best = np.lexsort([rows, -scores])[:k] if len(scores) <= 4 * k else self._best(rows, scores, k)
            rows, scores = rows[best], scores[best]
            if depth == n:
                break
            edge = np.where(up, self.sorted[n - depth], self.sorted[depth - 1])
            if len(scores) == k and edge @ query < scores[-1]:
                break
            done, depth = depth, depth * 4
        return self.ids[rows], scores

    @staticmethod
    def _best(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= limit)
        return near[np.lexsort([rows[near], -scores[near]])[:k]]


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding",
          scale: float | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best other rows for each row where ``is_query`` holds, by inner product.

    With ``scale``, components x count as floor(scale * x).  Such whole-number
    scores are exact while they stay below 2**53.  Returns ``query_id``, ``rank``
    from 1, ``key`` and ``score``; ties go to the smaller key.  A query with
    fewer candidates gets them all.  Vectors that are null, empty, or hold null
    or non-finite components take no part, nor do rows without a key; vectors are
    compared only with those of the same length.  Of repeated query rows one counts.

    Queries and candidates meet in blocks of bounded size, each pair of blocks in
    a task of its own.
    """
    valid = vectors.where(is_finite_vector(F.col(vector)) & F.col(key).isNotNull())
    own = valid.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("length"),
                       is_query.alias("is_query"))
    counts = own.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = (max(1, -(-n // block_rows)) for n in counts)
    spread = lambda n, word: F.pmod(F.xxhash64(F.lit(word), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = own.select("length", spread(blocks, "block").alias("block"), every(query_blocks).alias("query_block"),
                            F.lit(False).alias("is_query"), "id", "vector")
    queries = own.where("is_query").dropDuplicates(["id"]).select(
        "length", every(blocks).alias("block"), spread(query_blocks, "query").alias("query_block"), "is_query", "id", "vector")

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        mark, ids, values = np.asarray(table["is_query"]), np.asarray(table["id"]), matrix(table["vector"])
        if scale is not None:
            values = np.floor(scale * values)
        found = []
        if mark.any() and not mark.all():
            lists = SortedLists(ids[~mark], values[~mark])
            for query, vector_ in zip(ids[mark], values[mark]):
                best, scores = lists.search(vector_, query, k)
                found.append((np.full(len(best), query), best, scores))
        query, best, scores = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(best, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    hits = candidates.unionAll(queries).groupBy("length", "block", "query_block").applyInArrow(
        search, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
