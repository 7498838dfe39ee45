"""Repeated and shared keys found from words of positions, and stored tables merged by them."""

from __future__ import annotations

from fareline.functions.positions import once_per_key, without_keys
from fareline.operators.ingest import drop_copies

KEY = ["name", "place"]
ROWS = "name string, place long, value int"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_rows_near_a_repeated_key_are_shuffled(spark):
    rows = [("a", i, i) for i in range(300)] + [("b", -i, i) for i in range(1, 100)]
    single = drop_copies(spark.createDataFrame(rows, ROWS), KEY)
    assert "Exchange" not in single._jdf.queryExecution().executedPlan().toString()
    assert rows_of(single) == sorted(rows, key=str)
    seen = []
    near = once_per_key(spark.createDataFrame(rows + [("a", 70, 70)], ROWS), KEY, lambda df: seen.append(df.count()) or df.distinct())
    assert seen == [65] and rows_of(near) == sorted(rows, key=str)


def test_copies_are_dropped_whatever_is_null(spark):
    rows = [("a", 1, 1), ("a", None, 2), (None, 1, 3), (None, None, 4), ("b", 64, None)]
    for max_words in (0, 1000):
        df = spark.createDataFrame(rows * 2 + [("c", 1, 5)], ROWS)
        assert rows_of(once_per_key(df, KEY, lambda df: df.dropDuplicates(KEY), max_words)) == sorted(rows + [("c", 1, 5)], key=str)


def test_rows_without_a_partner(spark):
    rows = [("a", i, i) for i in range(130)] + [("a", None, 1), (None, 5, 2)]
    df = spark.createDataFrame(rows, ROWS)
    other = spark.createDataFrame([r for r in rows if r[1] != 77], ROWS)
    for max_words in (0, 1000):
        assert rows_of(without_keys(df, other, KEY, max_words)) == sorted([("a", 77, 77), ("a", None, 1), (None, 5, 2)], key=str)
    assert without_keys(df.dropna(), df, KEY) is None
