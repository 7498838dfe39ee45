"""Counts of the distinct value combinations of many column sets, in one pass over the rows.

Each column's values are numbered, so that a combination is one whole number.  A task sorts
the numbers of many rows together and sends on only different ones, packed as the bits of
words.  So the work for a column set is a sort of numbers, and hardly anything is shuffled
for columns with few values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most values, about, of a column that are numbered and sent to all tasks.
NUMBERED_VALUES = 1_000_000
#: Rows that a task looks at together.
ROWS_TOGETHER = 1 << 20

_NUMBERED = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DateType,
             T.TimestampType, T.TimestampNTZType, T.DecimalType, T.StringType)


def _grouped_alike(df: DataFrame) -> DataFrame:
    """``df`` with zeros of one sign, which Spark groups together."""
    return df.select(*[(F.col(f.name) + F.lit(0).cast(f.dataType)).alias(f.name) if isinstance(f.dataType, (T.FloatType, T.DoubleType))
                       else F.col(f.name) for f in df.schema])


def column_values(df: DataFrame) -> tuple[dict[str, int], dict[str, pa.Array]]:
    """The number of values of each column (NULL a value), and the sorted values of those with not too many."""
    about = df.agg(*[F.approx_count_distinct(c).alias(c) for c in df.columns]).first()
    counts, values = {}, {}
    for field in df.schema:
        own = _grouped_alike(df.select(field.name)).distinct()
        if isinstance(field.dataType, _NUMBERED) and about[field.name] <= NUMBERED_VALUES:
            found = own.toArrow()[field.name].combine_chunks()
            values[field.name] = found.take(pc.sort_indices(found))
            counts[field.name] = len(found)
        else:
            counts[field.name] = own.count()
    return counts, values


def _words(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold the given numbers as bits: place of each word, and its bits."""
    numbers.sort()
    place = numbers >> 6
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return place[first], np.bitwise_or.reduceat(np.left_shift(np.uint64(1), (numbers & 63).astype(np.uint64)), first).view(np.int64)


def count_combinations(df: DataFrame, column_sets: Sequence[tuple[str, ...]], values: dict[str, pa.Array]) -> dict[tuple[str, ...], int]:
    """The number of distinct combinations in each column set whose ``values`` are all given and can be numbered together."""
    sets = [s for s in column_sets if all(c in values for c in s) and math.prod(len(values[c]) for c in s) < 2 ** 62]
    if not sets:
        return {}
    used = [c for c in df.columns if any(c in s for s in sets)]
    known = {c: values[c] for c in used}

    def combine(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        number = {c: np.asarray(pc.index_in(rows[c].combine_chunks().cast(known[c].type), value_set=known[c])).astype(np.int64) for c in used}
        for i, columns in enumerate(sets):
            # Neighbours in the column of most values share a word.
            ordered = sorted(columns, key=lambda c: len(known[c]))
            numbers = number[ordered[0]].copy()
            for c in ordered[1:]:
                numbers = numbers * len(known[c]) + number[c]
            place, bits = _words(numbers)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), i, dtype=np.int32)), pa.array(place), pa.array(bits)],
                                             ["set", "place", "bits"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= ROWS_TOGETHER:
                yield from combine(pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            yield from combine(pa.Table.from_batches(held))

    words = _grouped_alike(df.select(*used)).mapInArrow(count, "set int, place bigint, bits bigint").groupBy("set", "place").agg(
        F.bit_or("bits").alias("bits"))
    found = {row["set"]: row["n"] for row in words.groupBy("set").agg(F.sum(F.bit_count("bits")).alias("n")).collect()}
    return {s: found.get(i, 0) for i, s in enumerate(sets)}
