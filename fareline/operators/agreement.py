"""Functional dependencies with left sides of any size, from what pairs of rows agree on.

Two rows that agree on all of X but differ on A refute X -> A, and with it every
dependency of A on a part of X.  So a few telling pairs settle most of the lattice
of column sets.  The search starts with all pairs of a small sample.  The smallest
left sides that those leave open are then checked on a larger sample, and what that
leaves open on all rows.  Rows that refute one are a new pair to learn from; when there
are no more, exactly the minimal dependencies are left.

For a check, rows are dealt by two of the columns of X, so rows that are equal on X
meet in one task, and many left sides share one shuffle.  Dealt rows are packed, since
the values of all columns together take few bits.  Where no two columns of X deal the
rows evenly, each task compares the rows that it has, and then only one row of each group
and task is sent on.  Only column sets, as bit masks, reach Spark's driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.session import materialize

#: Rows, about, whose pairs are all compared at first.
SAMPLE_ROWS = 3000
#: Rows, about, on which left sides are checked before all rows are dealt.
SCREEN_ROWS = 200_000
#: Stands for null among the codes of a column.
NULL_CODE = -0x5851F42D4C957F2D
#: Largest share of the rows that may be equal on the columns by which rows are dealt.
MAX_SHARE = 0.02
#: Most columns: each is a bit of a mask.
MAX_COLUMNS = 62
#: Bits of a packed word that hold values; the sign stays free.
WORD_BITS = 63


def _agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Masks of the columns on which rows agree; the last axis of both holds the columns."""
    mask = np.zeros(np.broadcast_shapes(left.shape, right.shape)[:-1], dtype=np.int64)
    for column in range(left.shape[-1]):
        mask |= (left[..., column] == right[..., column]).astype(np.int64) << column
    return mask


def _sample_agreement(rows: np.ndarray) -> np.ndarray:
    def pairs(i: int) -> np.ndarray:
        masks = _agreement(rows[i:i + 256, None], rows[None, i:])
        return np.unique(masks[np.triu_indices(masks.shape[0], 1, masks.shape[1])])  # no row with itself

    parts = [pairs(i) for i in range(0, len(rows), 256)]
    # No pair need agree on anything: this keeps the empty left side out.
    return np.unique(np.concatenate([np.zeros(1, dtype=np.int64), *parts]))


def _group_keys(rows: np.ndarray, left: int) -> np.ndarray:
    key = np.zeros(len(rows), dtype=np.uint64)
    for column in range(rows.shape[1]):
        if left >> column & 1:
            # Codes can be small numbers, so they are mixed before they meet those of other columns.
            code = np.ascontiguousarray(rows[:, column]).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            key = (key ^ code ^ code >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
    return key.view(np.int64)


def group_agreement(rows: np.ndarray, left_sides: Sequence[int]) -> np.ndarray:
    """Masks of neighbouring rows in the groups that are equal on each of the ``left_sides``.

    A column that is not constant in a group differs between some two neighbours.
    """
    found = [np.zeros(0, dtype=np.int64)]
    for left in left_sides:
        key = _group_keys(rows, left)
        order = np.argsort(key, kind="stable")
        same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        found.append(np.unique(_agreement(rows[order[same]], rows[order[same + 1]])))
    return np.unique(np.concatenate(found))


def open_left_sides(agreement: np.ndarray, columns: int, right: int, max_lhs: int) -> np.ndarray:
    """Masks of the smallest left sides that no pair of rows refutes for column ``right``."""
    refuting = agreement[agreement >> right & 1 == 0]
    refuting = refuting[np.argsort(-np.bitwise_count(refuting).astype(int), kind="stable")]
    found = np.zeros(1, dtype=np.int64)  # the empty left side
    for mask in refuting:
        refuted = found & ~mask == 0
        if refuted.any():
            outside = np.array([1 << c for c in range(columns) if c != right and not mask >> c & 1], dtype=np.int64)
            larger = np.unique(found[refuted][:, None] | outside)
            larger, kept = larger[np.bitwise_count(larger) <= max_lhs], found[~refuted]
            # The larger ones never contain each other, since no refuted one contained another.
            found = np.concatenate([kept, larger[~(larger[:, None] & kept == kept).any(axis=1)]])
    return found


def _dealt_by(sample: np.ndarray, left_sides: set[int]) -> dict[tuple[int, ...], list[int]]:
    """Left sides by the columns that deal their rows evenly; under no column those that have none."""
    even = [dealt for size in (1, 2) for dealt in combinations(range(sample.shape[1]), size)
            if len(sample) and max(Counter(map(tuple, sample[:, dealt].tolist())).values()) <= MAX_SHARE * len(sample)]
    out, rest = {}, set(left_sides)
    within = lambda dealt: [left for left in rest if all(left >> c & 1 for c in dealt)]
    while rest:
        # The columns that serve most of the rest come first, so that few shuffles do.
        best = max([*even, ()], key=lambda dealt: (len(within(dealt)) if dealt else 0.5))
        out[best] = sorted(within(best))
        rest -= set(out[best])
    return out


def _matrix(batches: Iterator[pa.RecordBatch] | list[pa.RecordBatch], width: int) -> np.ndarray:
    parts = [np.stack([np.asarray(c) for c in batch.columns], axis=1) for batch in batches]
    return np.concatenate([np.zeros((0, width), dtype=np.int64), *parts])


def _places(coded: DataFrame) -> list[tuple[int, int, int, int]]:
    """For each column its word, the bits behind it there, its own bits and its smallest value; all bits if it needs them."""
    value = lambda c: F.when(F.col(c) != NULL_CODE, F.col(c))
    ends = coded.agg(*[f(value(c)) for c in coded.columns for f in (F.min, F.max)]).first()
    low = [ends[2 * i] or 0 for i in range(len(coded.columns))]
    bits = [((ends[2 * i + 1] or 0) - low[i] + 1).bit_length() for i in range(len(low))]
    places, words, used = {}, 0, WORD_BITS
    for i in sorted(range(len(bits)), key=lambda i: -bits[i]):
        if used + bits[i] > WORD_BITS:
            words, used = words + 1, 0
        places[i] = (words - 1, used, bits[i], low[i]) if bits[i] <= WORD_BITS else (words - 1, 0, 64, 0)
        used += bits[i]
    return [places[i] for i in range(len(bits))]


def _packed(coded: DataFrame, places: list[tuple[int, int, int, int]]) -> list[Column]:
    """The words that hold the columns; a null is 0 and the smallest value 1."""
    words: dict[int, Column] = {}
    for name, (word, behind, bits, low) in zip(coded.columns, places):
        value = F.col(name) if bits > WORD_BITS else F.shiftleft(F.when(F.col(name) == NULL_CODE, 0).otherwise(
            F.col(name) - F.lit(low) + 1).cast("long"), behind)
        words[word] = words[word].bitwiseOR(value) if word in words else value
    return [words[i].alias(f"w{i}") for i in range(len(words))]


def _unpacked(words: np.ndarray, places: list[tuple[int, int, int, int]]) -> np.ndarray:
    rows = np.empty((len(words), len(places)), dtype=np.int64)
    for column, (word, behind, bits, _) in enumerate(places):
        rows[:, column] = words[:, word] if bits > WORD_BITS else words[:, word] >> behind & (1 << bits) - 1
    return rows


def _searched(coded: DataFrame, places: list[tuple[int, int, int, int]], dealt: tuple[int, ...], left_sides: list[int]) -> np.ndarray:
    """What rows that are equal on one of the ``left_sides`` agree on, over all rows, dealt by columns of each of these."""
    words = _packed(coded, places)
    width = len(words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _unpacked(_matrix(batches, width), places)
        yield pa.RecordBatch.from_arrays([pa.array(group_agreement(rows, left_sides))], ["mask"])

    def own(column: int) -> Column:
        word, behind, bits, _ = places[column]
        return F.col(f"w{word}") if bits > WORD_BITS else F.shiftright(f"w{word}", behind).bitwiseAND(F.lit((1 << bits) - 1))

    masks = coded.select(*words).repartition(*map(own, dealt)).mapInArrow(search, "mask bigint").distinct()
    return np.asarray(masks.toArrow()["mask"])


def _searched_in_place(coded: DataFrame, left_sides: list[int]) -> np.ndarray:
    """As :func:`_searched`, for left sides on which very many rows can be equal."""
    columns = coded.columns
    width = len(columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _matrix(batches, width)
        masks = group_agreement(rows, left_sides)
        yield batch(masks, np.zeros(len(masks), dtype=np.int64), np.zeros((len(masks), width), dtype=np.int64))
        for left in left_sides:
            keys, first = np.unique(_group_keys(rows, left), return_index=True)
            yield batch(keys, np.full(len(keys), left), rows[first])

    def batch(number: np.ndarray, left: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, (number, left, *rows.T.copy()))], ["number", "left", *columns])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _matrix(batches, width + 1)
        for left in np.unique(rows[:, 0]):
            masks = group_agreement(rows[rows[:, 0] == left, 1:], [int(left)])
            yield pa.RecordBatch.from_arrays([pa.array(masks)], ["mask"])

    # A row with a left side stands for its group in a task; one without holds a mask.
    found = materialize(coded.mapInArrow(search, ", ".join(f"{c} bigint" for c in ["number", "left", *columns])), "agreement")
    between = found.where("left <> 0").repartition("left", "number").select("left", *columns).mapInArrow(compare, "mask bigint")
    return np.asarray(found.where("left = 0").select(F.col("number").alias("mask")).unionAll(between).distinct().toArrow()["mask"])


def _code(name: str, dtype: T.DataType) -> Column:
    """A number for each value of a column: the value itself where it is one, since that packs well, or else its hash."""
    value = F.col(f"`{name}`")
    if isinstance(dtype, T.DecimalType) and dtype.precision <= 18:
        number = (value * F.lit(10 ** dtype.scale).cast("decimal(19,0)")).cast("long")
    elif isinstance(dtype, (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        number = value.cast("long")
    else:
        return F.xxhash64(value, value.isNull())
    return F.coalesce(number, F.lit(NULL_CODE))


def minimal_dependencies(df: DataFrame, right_sides: Sequence[str], max_lhs: int | None = None, seed: int = 11) -> tuple[list[tuple], list[tuple]]:
    """Every minimal dependency of a right side on one to ``max_lhs`` columns, and every minimal key of that size.

    Dependencies are (left side, right side), keys are left sides; all name columns in
    table order.  Null equals null.
    """
    names = df.columns
    width, max_lhs = len(names), len(names) if max_lhs is None else max_lhs
    if width > MAX_COLUMNS:
        raise ValueError(f"at most {MAX_COLUMNS} columns")
    coded = materialize(df.select(*[_code(f.name, f.dataType).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]), "coded-rows")
    total = max(coded.count(), 1)
    sample = _matrix(coded.sample(False, min(1.0, SAMPLE_ROWS / total), seed).toArrow().to_batches(), width)
    agreement = _sample_agreement(sample)

    # No two rows agree on one column more, which is a number of the row: a left side that determines it is a key.
    rights = [*map(names.index, right_sides), width]
    places = _places(coded)
    # What a sample leaves open is dealt anew for each pair that refutes it, so samples grow with the table.
    sizes = [size for size in (SCREEN_ROWS, total // 8) if SCREEN_ROWS <= size < total]
    screens = [materialize(coded.sample(False, size / total, seed + 1 + i), "coded-sample") for i, size in enumerate(sizes)]
    for rows in [*screens, coded]:
        searched: set[int] = set()
        while True:
            found = {right: open_left_sides(agreement, width, right, max_lhs).tolist() for right in rights}
            todo = {left for own in found.values() for left in own} - searched
            if not todo:
                break
            for dealt, left_sides in _dealt_by(sample, todo).items():
                search = _searched(rows, places, dealt, left_sides) if dealt else _searched_in_place(rows, left_sides)
                agreement = np.union1d(agreement, search)
            searched |= todo
    named = lambda left: tuple(n for i, n in enumerate(names) if left >> i & 1)
    return [(named(left), names[right]) for right in rights[:-1] for left in found[right]], [named(left) for left in found[width]]
