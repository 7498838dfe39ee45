"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def keep_unless(predicate: Column) -> Column:
    """Filter condition that keeps a row unless ``predicate`` is true.

    Matches SQL ``DELETE ... WHERE p``: a row where ``p`` is NULL stays.
    """
    return ~F.coalesce(predicate, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(True)
    return reduce(lambda a, b: a & b, conditions)


def exact_mean(column: str | Column) -> Column:
    """Mean of a decimal column: exact decimal sum over non-null values / count, as double."""
    col = F.col(column) if isinstance(column, str) else column
    return F.sum(col).cast("double") / F.count(col)


def bin_column(value: Column, bins: Sequence[tuple[str, float, float]], default: str = "other") -> Column:
    """Label of the first bin with ``lower <= value < upper``.

    NULL stays NULL; a value in no bin (negative, NaN) gets ``default``.
    """
    expr = None
    for label, lower, upper in bins:
        cond = value >= F.lit(lower)
        if upper != float("inf"):
            cond = cond & (value < F.lit(upper))
        else:
            cond = cond & ~F.isnan(value.cast("double"))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(default))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(expr)


def is_missing(column: str, dtype) -> Column:
    """True when a raw value is absent: NULL, or NaN for floating-point columns."""
    from pyspark.sql import types as T

    col = F.col(column)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def fraction_at_least(numerator: Column, denominator: Column, threshold) -> Column:
    """``numerator / denominator >= threshold`` compared exactly in integers.

    ``threshold`` is a :class:`fractions.Fraction`; both sides are multiplied
    out so no floating-point rounding decides a boundary case.
    """
    from fractions import Fraction

    t = Fraction(threshold)
    return (numerator.cast("decimal(38,0)") * F.lit(t.denominator).cast("decimal(38,0)")) >= (
        denominator.cast("decimal(38,0)") * F.lit(t.numerator).cast("decimal(38,0)")
    )
