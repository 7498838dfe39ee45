"""Repeated and shared keys, found without shuffling the rows.

A key with a whole-number column, such as a row's position in its file, is looked at in
words: the keys of 64 neighbouring positions are the bits of one number.  Tasks combine
the words of their own rows, so only about a row for every 64 keys is shuffled.  The few
words of interest are then sent to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.columns import all_of
from fareline.functions.joins import DEFAULT_BROADCAST_ROWS
from fareline.session import materialize


def position_column(df: DataFrame, key: Sequence[str]) -> str | None:
    """The last whole-number column of ``key``."""
    whole = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    return next((c for c in reversed(key) if isinstance(df.schema[c].dataType, whole)), None)


def _bit(position: str) -> Column:
    return F.expr(f"shiftleft(1L, cast(`{position}` & 63 as int))")


def _word_key(key: Sequence[str], position: str) -> list[Column]:
    return [(F.shiftright(F.col(c).cast("long"), 6) if c == position else F.col(c)).alias(f"_word{i}") for i, c in enumerate(key)]


def _words(df: DataFrame, key: Sequence[str], position: str) -> DataFrame:
    return df.groupBy(*_word_key(key, position)).agg(F.bit_or(_bit(position)).alias("_bits"), F.count(F.lit(1)).alias("_rows"))


def _in_word(key: Sequence[str], position: str) -> Column:
    """Whether a row belongs to a word; null equals null."""
    return all_of([own.eqNullSafe(F.col(f"_word{i}")) for i, own in enumerate(
        F.shiftright(F.col(c).cast("long"), 6) if c == position else F.col(c) for c in key)])


def once_per_key(df: DataFrame, key: Sequence[str], drop: Callable[[DataFrame], DataFrame],
                 max_words: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` without the rows that ``drop`` removes, which are repeats of a ``key``.

    Only rows near a repeated key are given to ``drop``.  ``df`` is read once here, and up
    to twice for the result.
    """
    position = position_column(df, key)
    if position is None:
        return drop(df)
    repeated = materialize(_words(df, key, position).where("coalesce(bit_count(_bits), 0) < _rows").drop("_bits", "_rows"), "repeated-keys")
    words = repeated.count()
    if words == 0 or words > max_words:
        return df if words == 0 else drop(df)
    near = lambda how: df.join(F.broadcast(repeated), _in_word(key, position), how)
    return near("left_anti").unionByName(drop(near("left_semi")))


def without_keys(df: DataFrame, other: DataFrame, key: Sequence[str], max_words: int = DEFAULT_BROADCAST_ROWS) -> DataFrame | None:
    """Rows of ``df`` whose ``key`` is not in ``other``; None if there are none.  A null is in no other key."""
    position = position_column(df, key)
    if position is None or position != position_column(other, key):
        return df.join(other.select(*key), list(key), "left_anti")
    names = [f"_word{i}" for i in range(len(key))]
    theirs = _words(other, key, position).select(*names, F.col("_bits").alias("_theirs"))
    left = _words(df, key, position).join(theirs, names, "left").select(*names, F.expr("_bits & ~coalesce(_theirs, 0L)").alias("_left"))
    left = materialize(left.where("coalesce(_left, 1) <> 0"), "keys-left")
    words = left.count()
    if words == 0:
        return None
    if words > max_words:
        return df.join(other.select(*key), list(key), "left_anti")
    rows = df.join(F.broadcast(left), _in_word(key, position)).where(F.coalesce(F.col("_left").bitwiseAND(_bit(position)), F.lit(1)) != 0)
    return rows.select(*df.columns)
