"""Near-duplicate embeddings by an exact metric range join.

A cosine of t or more between two vectors means a distance of at most
r = sqrt(2 - 2t) between their directions.  A few pivots partition the vectors:
each belongs to the cell of its nearest pivot.  By the triangle inequality, a
vector can have partners in the cell of pivot p only if it is at most 2r farther
from p than from its own pivot, so it is copied to those cells and no others.
Cells then join independently, each in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.vectors import is_finite_vector, matrix
from fareline.session import materialize

MIN_COSINE = 0.93
#: Vectors that a block of a cell holds, about, and most pivots.
BLOCK_ROWS, MAX_PIVOTS = 4096, 256


def _directions(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def join_components(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the links ``left``-``right`` into ``parent``, which names each item's smallest known member."""
    while True:
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return parent
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _cells(rows: DataFrame, pivots: dict[int, np.ndarray], radius: float) -> DataFrame:
    """Each vector in its own cell (``home``) and in the later cells where it can have partners."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(1))
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                directions = _directions(matrix(own.column(4)))
                near = pivots[length] if length in pivots else directions[:1] * 0
                distance = np.sqrt(np.maximum(0, 1 + (near ** 2).sum(axis=1) - 2 * directions @ near.T))
                home = distance.argmin(axis=1)
                own_distance = distance[np.arange(len(home)), home][:, None]
                # Each pair is to meet once: in the later one of its two cells.  Distances near zero have
                # rounding errors of about 1e-8, which the margin covers.
                row, cell = np.nonzero((distance <= own_distance + 2 * radius + 1e-6)
                                       & (np.arange(len(near)) >= home[:, None]))
                copy = own.take(pa.array(row))
                yield copy.append_column("cell", pa.array(cell.astype(np.int32))).append_column(
                    "home", pa.array(home[row] == cell))

    return rows.select("label", "length", "id", "copies", "vector").mapInArrow(
        assign, "label string, length int, id bigint, copies bigint, vector array<double>, cell int, home boolean")


def vector_links(rows: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id``, ``links`` and ``low`` of the vectors that have partners, possibly in several rows each.

    ``rows`` has ``label``, ``length``, ``id``, ``copies`` and ``vector``.
    ``links`` counts partners with their copies; ``low`` is a vector reachable over links.
    """
    largest = rows.groupBy("label", "length").count().agg(F.max("count")).first()[0] or 0
    count = min(MAX_PIVOTS, max(1, largest // block_rows))
    sample = rows.orderBy(F.xxhash64(F.lit("pivot"), "id"), "id").limit(count).select("length", "vector").collect()
    pivots = {n: _directions(np.array([r["vector"] for r in sample if r["length"] == n])) for n in {r["length"] for r in sample}}
    cells = materialize(_cells(rows, pivots, float(np.sqrt(2 - 2 * min_cosine))), "vector-cells")
    blocks = cells.groupBy("label", "length", "cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64(F.lit("block"), "id"), "blocks").cast("int")
    dealt = cells.join(blocks, ["label", "length", "cell"]).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"first": F.least("block", "other"), "second": F.greatest("block", "other")})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies, home = (np.asarray(table[c]) for c in ("id", "copies", "home"))
        block, directions = np.asarray(table["block"]), _directions(matrix(table["vector"]))
        one, two = (np.flatnonzero(block == table[c][0].as_py()) for c in ("first", "second"))
        same = table["first"][0].as_py() == table["second"][0].as_py()
        links, parent = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for start in range(0, len(one), 512):
            part = one[start:start + 512]
            near = directions[part] @ directions[two].T >= min_cosine
            a, b = np.nonzero(near)
            a, b = part[a], two[b]
            keep = (home[a] | home[b]) & ((a < b) if same else True)
            a, b = a[keep], b[keep]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            parent = join_components(parent, a, b)
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "low": ids[parent[found]]})

    return dealt.select("label", "length", "cell", "first", "second", "block", "home", "id", "copies", "vector").groupBy(
        "label", "length", "cell", "first", "second").applyInArrow(compare, "id bigint, links bigint, low bigint")


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                           min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors of equal, non-null label are linked if their cosine is at least
    ``min_cosine``.  Vectors that are null, empty, zero, or hold null or
    non-finite components link with nothing, nor do vectors of different length.
    Equal vectors are compared once, and count as linked to each other.  The
    component is the smallest key reachable over links; its row is ``kept``.
    """
    usable = is_finite_vector(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull()
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                          F.when(usable, F.col(vector).cast("array<double>")).alias("vector"))
    distinct = materialize(
        rows.where("vector is not null and id is not null").groupBy("label", "vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")).select(
            "label", F.size("vector").alias("length"), "id", "copies", "vector"), "vector-distinct")
    links = materialize(vector_links(distinct, min_cosine, block_rows), "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    partners = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = materialize(
        distinct.join(partners, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
            F.col("label").alias("own_label"), F.col("vector").alias("own_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id")), "vector-components")
    result = rows.join(known, (F.col("label") == F.col("own_label")) & (F.col("vector") == F.col("own_vector")), "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("id") == component).alias("kept"))
