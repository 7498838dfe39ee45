"""Bounded, repeatable samples of labelled documents for training classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.text_batches import LOWER, SPACE, SpanHasher, piece_groups, word_spans

_STEPS = 1 << 30


def balanced_rows(labelled: DataFrame, key: str, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label, or all if there are fewer.

    The labels are counted, and a row is taken if the hash of its key is small
    enough, so the choice needs no sort and is the same in every run.
    """
    labelled = labelled.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    shares = labelled.groupBy(F.col(label).alias("_label")).agg(
        F.least(F.lit(1.0), F.lit(float(rows_per_label)) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_STEPS))
    return labelled.join(F.broadcast(shares), labelled[label] == shares["_label"]).where(
        draw < F.col("_share") * _STEPS).drop("_label", "_share")


def _sketches(column: pa.Array) -> np.ndarray:
    """Smallest hash of three consecutive words of each text; near copies mostly agree in it."""
    out = np.full(len(column), np.iinfo(np.int64).max, dtype=np.int64)
    for group in piece_groups(column):
        for piece in group:
            starts, ends = word_spans(SPACE[piece.data])
            if not len(starts):
                continue
            words = SpanHasher(LOWER[piece.data])(starts, ends)
            owner = piece.owner(starts)
            at, last = np.arange(len(words)), np.searchsorted(owner, owner, side="right") - 1  # last word of the same text
            mixed = (words * np.uint64(3) + words[np.minimum(at + 1, last)] * np.uint64(5)
                     + words[np.minimum(at + 2, last)] * np.uint64(7))
            mixed = ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(2)).astype(np.int64)
            np.minimum.at(out, piece.rows[owner], mixed)
    return out


def training_texts(docs: DataFrame, labels: DataFrame, key: str, label: str, text: str,
                   rows_per_label: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """``label``, ``text`` and ``extra`` columns of a bounded sample in which near copies count once.

    ``labels`` holds ``key`` and ``label``.  The sampled labels are few, so they
    are sent to the documents and no text is shuffled to be joined.
    """
    chosen = balanced_rows(labels.select(key, label), key, label, rows_per_label)
    rows = docs.select(key, text, *extra).join(F.broadcast(chosen), key).where(F.col(text).isNotNull())
    rows = rows.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"), *extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("sketch", pa.array(_sketches(batch.column(1)), type=pa.int64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, sketch bigint").dropDuplicates(["label", "sketch"]).drop("sketch")
