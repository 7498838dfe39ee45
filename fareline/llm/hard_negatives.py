"""Hard negatives for contrastive training, read from ordered blocks of candidates.

All vectors are stored once as Parquet, ordered by label and along a Hilbert curve
through the dimensions that vary most, so that a block (a row group) holds
neighbours.  Every dimension is a column of its own; the smallest and largest
components that Parquet keeps for each block are its zone map.

From a zone map and an anchor, interval arithmetic bounds the scores of a whole
block.  A search reads only the blocks whose bounds reach into one of the anchor's
score windows and above what it has found there, the most promising block first.
The first search finds each anchor's positives, the second one its negatives within
a window of scores below each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.vectors import is_finite_vector, matrix
from fareline.session import materialize, scratch_dir

#: Candidates in a block, candidates that a task searches at least, anchors that it serves at most, and most tasks per anchor.
BLOCK_ROWS, PART_ROWS, ANCHOR_ROWS, MAX_PARTS = 2048, 8192, 2048, 4096
#: Dimensions that the curve runs through, and bits of each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers below ``2 ** bits``.

    From the highest bit down, every set bit mirrors the axes below it and every
    clear one swaps them with the first axis; a Gray code then gives the place.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in 1 << np.arange(bits - 1, 0, -1):
        for axis in axes:
            high = (axis & bit) != 0
            change = np.where(high, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(high, bit - 1, change)
            axis ^= change
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for bit in 1 << np.arange(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & bit, bit - 1, 0)
    place = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes ^ flip:
            place = place << 1 | axis >> level & 1
    return place


def _ordered_blocks(rows: DataFrame, scale: float, folder: str, parts: int) -> DataFrame:
    """Store ``rows`` (id, label, is_anchor, vector) in curve order; returns ``part`` and ``path`` of every file."""
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    component = [F.coalesce(F.get("vector", F.lit(i)).cast("double"), F.lit(0.0)) for i in range(width)]
    spread = rows.agg(F.array(*[F.avg(c) for c in component]), F.array(*[F.stddev_pop(c) for c in component])).first()
    mean, deviation = (np.nan_to_num(np.array(x, dtype=np.float64)) for x in spread)
    axes = np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS]
    names = [f"v{i}" for i in range(width)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(3))
            from_mean = (vectors[:, axes] - mean[axes]) / np.where(deviation[axes] > 0, deviation[axes], 1)
            cells = np.clip((from_mean / 6 + 0.5) * 2 ** CURVE_BITS, 0, 2 ** CURVE_BITS - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(hilbert_positions(cells, CURVE_BITS)),
                                              *np.floor(scale * vectors).T.copy()], ["id", "label", "is_anchor", "curve", *names])

    padded = rows.select("id", "label", "is_anchor", F.array(*component).alias("vector"))
    placed = padded.mapInArrow(place, ", ".join(["id bigint, label bigint, is_anchor boolean, curve bigint",
                                                 *[f"{n} double" for n in names]]))
    # The id takes part in the order, so that very many equal vectors still spread over several files.
    placed.repartitionByRange(parts, "label", "curve", "id").sortWithinPartitions("label", "curve", "id").withColumn(
        "part", F.spark_partition_id()).write.option("parquet.block.row.count.limit", BLOCK_ROWS).parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)
    return stored.select("part", F.input_file_name().alias("path")).distinct()


class Blocks:
    """The blocks of one file with their zone maps."""

    def __init__(self, source: pa.NativeFile, names: list[str]):
        self.file, self.names = pq.ParquetFile(source), names
        columns = {self.file.schema.column(i).name: i for i in range(len(self.file.schema))}
        edges = np.array([[self._edges(block, columns[n]) for n in ["label", *names]] for block in range(self.file.num_row_groups)])
        self.labels, self.low, self.high = edges[:, 0], edges[:, 1:, 0], edges[:, 1:, 1]

    def _edges(self, block: int, column: int) -> tuple[float, float]:
        found = self.file.metadata.row_group(block).column(column).statistics
        return (found.min, found.max) if found is not None and found.has_min_max else (-np.inf, np.inf)

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest score that each vector can have with a row of each block."""
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and vectors of a block, by ascending id."""
        table = self.file.read_row_group(block, columns=["id", "label", *self.names])
        order = np.argsort(np.asarray(table["id"]), kind="stable")
        vectors = np.stack([np.asarray(table[n]) for n in self.names], axis=1)
        return np.asarray(table["id"])[order], np.asarray(table["label"])[order], vectors[order]


class Search:
    """The ``k`` best candidates so far in each score window of each anchor."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 same_label: bool, k: int):
        self.ids, self.labels, self.vectors, self.same_label, self.k = ids, labels, vectors, same_label, k
        self.floor, self.high = low.copy(), high  # anchors x windows; the floor rises to the k-th best score
        self.scores = np.full((*low.shape, k), -np.inf)
        self.found = np.zeros((*low.shape, k), dtype=np.int64)

    def read(self, blocks: Blocks) -> None:
        """Search the blocks of a file that can hold a better candidate."""
        least, most = blocks.bounds(self.vectors)
        first, last = blocks.labels.T
        for block in np.argsort(-most.max(axis=0), kind="stable"):
            inside = (self.labels >= first[block]) & (self.labels <= last[block])
            wanted = inside if self.same_label else ~(inside & (first[block] == last[block]))
            open_ = wanted[:, None] & (most[:, block, None] >= self.floor) & (least[:, block, None] <= self.high)
            anchors = np.flatnonzero(open_.any(axis=1))
            if len(anchors):
                self._score(anchors, open_[anchors], *blocks.read(block))

    def _score(self, anchors: np.ndarray, open_: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        own = self.vectors[anchors]
        # Whole numbers below 2**24 are exact in single precision, which is twice as fast.
        small = (np.abs(own) @ np.abs(vectors).max(axis=0)).max() < 2 ** 24
        scores = own.astype(np.float32) @ vectors.astype(np.float32).T if small else own @ vectors.T
        allowed = (labels == self.labels[anchors, None]) == self.same_label
        scores[~allowed | (ids == self.ids[anchors, None])] = -np.inf
        for window in range(self.high.shape[1]):
            rows = np.flatnonzero(open_[:, window])
            if len(rows):
                self._keep_best(anchors[rows], window, scores[rows] if len(rows) < len(anchors) else scores, ids)

    def _keep_best(self, anchors: np.ndarray, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        floor, high = self.floor[anchors, window, None].astype(scores.dtype), self.high[anchors, window, None].astype(scores.dtype)
        hits = (scores >= floor) & (scores <= high) & (scores > -np.inf)
        if hits.sum() > 4 * self.k * len(anchors) and len(ids) > self.k:
            inside = np.where(hits, scores, -np.inf)
            hits &= inside >= np.partition(inside, len(ids) - self.k, axis=1)[:, len(ids) - self.k, None]
        row, column = np.nonzero(hits)
        # What was found before competes with the new hits; ties go to the smaller id.
        old_row, old = np.nonzero(self.scores[anchors, window] > -np.inf)
        row = np.concatenate([row, old_row])
        score = np.concatenate([scores[hits].astype(np.float64), self.scores[anchors[old_row], window, old]])
        found = np.concatenate([ids[column], self.found[anchors[old_row], window, old]])
        order = np.lexsort([found, -score, row])
        row, score, found = row[order], score[order], found[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < self.k
        self.scores[anchors[row[best]], window, rank[best]] = score[best]
        self.found[anchors[row[best]], window, rank[best]] = found[best]
        self.floor[anchors, window] = np.maximum(self.floor[anchors, window], self.scores[anchors, window, -1])


def _search(anchors: DataFrame, files: list[list[str]], width: int, k: int, band: tuple[int, int] | None) -> DataFrame:
    """``anchor``, ``positive``, ``id`` and ``score`` of the ``k`` best candidates in each part of the files.

    Without a ``band``, candidates share the anchor's label and ``positive`` is null.
    With one, their labels differ and their scores lie between these percentages of the
    score of one of the anchor's ``positives``.
    """
    names = [f"v{i}" for i in range(width)]
    result = pa.schema([("anchor", pa.int64()), ("positive", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])

    def search(table: pa.Table) -> pa.Table:
        ids, labels, vectors = np.asarray(table["id"]), np.asarray(table["label"]), matrix(table["vector"])
        if band is None:
            low, high = np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf)
        else:
            positives = table["positives"].to_pylist()
            low, high = np.full((2, len(ids), max(map(len, positives))), [[[np.inf]], [[-np.inf]]])
            for i, own in enumerate(positives):
                for j, positive in enumerate(own):
                    low[i, j], high[i, j] = -(-band[0] * positive["score"] // 100), band[1] * positive["score"] // 100
        found = Search(ids, labels, vectors, low, high, band is None, k)
        for path in files[table["part"][0].as_py()]:
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as source:
                found.read(Blocks(source, names))
        anchor, window, place = np.nonzero(found.scores > -np.inf)
        positive = [None if band is None else positives[a][w]["id"] for a, w in zip(anchor.tolist(), window.tolist())]
        return pa.table([ids[anchor], pa.array(positive, pa.int64()), found.found[anchor, window, place],
                         found.scores[anchor, window, place].astype(np.int64)], schema=result)

    groups = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(files) - 1))).alias("part"))
    return groups.repartition(len(files), "group", "part").groupBy("group", "part").applyInArrow(
        search, "anchor bigint, positive bigint, id bigint, score bigint")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int, negatives: int, band: tuple[int, int] = (50, 95),
                   scale: float = 256.0, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The hardest negatives of each anchor and each of its positives.

    Components x count as floor(scale * x) and scores are inner products, exact below
    2**53.  Higher scores come first, ties by the smaller key.  An anchor's positives are
    the first ``positives`` other rows of its label; the negatives of a positive are the
    first ``negatives`` rows of other labels that score between the ``band``'s percentages
    of the positive's score.  Where there are fewer, all are returned.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without a key or label (a whole number),
    and vectors that are null, empty, or hold null or non-finite components, take no part.
    A short vector counts as filled up with zeros.  Repeated rows are candidates of their own,
    but never for anchors of the same key; of repeated anchor rows the smallest counts.
    Repeated positives share their negatives.
    """
    spark = vectors.sparkSession
    rows = vectors.where(is_finite_vector(F.col(vector)) & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(vector).alias("vector"))
    total, anchor_rows = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not anchor_rows:
        return spark.createDataFrame([], schema)
    folder = scratch_dir(spark, "candidate-blocks")
    parts = min(-(-total // PART_ROWS), MAX_PARTS)
    stored = sorted(tuple(r) for r in _ordered_blocks(rows, scale, folder, parts).collect())
    files = [[path for _, path in stored[i * len(stored) // parts:(i + 1) * len(stored) // parts]] for i in range(parts)]
    files = [own for own in files if own]

    # Anchors that are neighbours on the curve search together, because they need the same blocks.
    blocks = spark.read.parquet(folder)
    width = sum(c.startswith("v") for c in blocks.columns)
    share = max(1, stored[-1][0] + 1), -(-anchor_rows // ANCHOR_ROWS)
    group = F.floor(F.col("part") * share[1] / share[0]) * share[1] + F.pmod(F.xxhash64("id"), F.lit(-(-share[1] // share[0])))
    anchors = blocks.where("is_anchor").select("id", "label", group.alias("group"), F.array(*[f"v{i}" for i in range(width)]).alias("vector"))
    anchors = materialize(anchors.groupBy("id").agg(F.min(F.struct("label", "vector", "group")).alias("own")).select("id", "own.*"), "anchors")

    def best(found: DataFrame, by: list[str], k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    own = materialize(best(_search(anchors, files, width, positives, None), ["anchor"], positives), "positives")
    windows = own.select("anchor", "id", "score").distinct().groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("score", "id"))).alias("positives"))
    found = _search(anchors.join(windows, anchors["id"] == windows["anchor"]).drop("anchor"), files, width, negatives, band)
    scores = own.select(F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).distinct()
    return best(found, ["anchor", "positive"], negatives).join(
        scores, (F.col("anchor") == F.col("anchor_id")) & (F.col("positive") == F.col("positive_id"))).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
