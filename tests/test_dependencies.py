"""Functional-dependency discovery: reference SQL, the hand-made fixture and brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from fareline import schema as S
from fareline.operators import agreement
from fareline.operators import combinations as value_combinations
from fareline.operators import dependencies as D
from fareline.operators import dependencies_sql as Q
from fareline.plans import catalog
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "name,sql",
    [("partition_counts", Q.PARTITION_COUNTS_SQL), ("check_dependency", Q.CHECK_DEPENDENCY_SQL)],
)
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, sf001), sf001, sql)


FIXTURE = [
    (1, 0, 0, 0, "k", None),
    (2, 0, 1, 1, "k", None),
    (3, 1, 0, 1, "k", "x"),
    (4, 1, 1, 0, "k", None),
]
FIXTURE_SCHEMA = "id int, a int, b int, c int, k string, n string"


def as_set(df):
    return {(tuple(r.lhs), r.rhs) for r in df.collect()}


def test_fixture_minimal_dependencies(spark):
    df = spark.createDataFrame(FIXTURE, FIXTURE_SCHEMA)
    found = as_set(D.discover_dependencies(df, key="ID"))
    want = {(("id",), c) for c in ["a", "b", "c", "k", "n"]}
    want |= {((c,), "k") for c in ["a", "b", "c", "n"]}
    for pair in combinations(["a", "b", "c"], 2):
        third = ({"a", "b", "c"} - set(pair)).pop()
        want |= {(pair, third), (pair, "id"), (pair, "n")}
    assert found == want
    assert len(found) == 18


def test_fixture_negative_pruning_misses_pairs(spark):
    df = spark.createDataFrame(FIXTURE, FIXTURE_SCHEMA)
    classified = D.classify_dependencies(df, key="id", pruning="negative")
    valid = {(tuple(r.lhs), r.rhs) for r in classified.collect() if r.status == "valid"}
    minimal_pairs = set()
    for pair in combinations(["a", "b", "c"], 2):
        third = ({"a", "b", "c"} - set(pair)).pop()
        minimal_pairs |= {(pair, third), (pair, "id"), (pair, "n")}
    assert not (valid & minimal_pairs)
    assert len([v for v in valid if len(v[0]) == 1]) == 9


def brute_holds(rows, cols, lhs, rhs):
    seen = {}
    for r in rows:
        key = tuple(r[cols.index(c)] for c in lhs)
        val = r[cols.index(rhs)]
        if key in seen and seen[key] != val:
            return False
        seen.setdefault(key, val)
    return True


def test_classification_equals_brute_force(spark):
    rng = random.Random(3)
    cols = ["id", "p", "q", "r", "s"]
    rows = []
    for i in range(60):
        p = rng.randint(0, 3)
        q = rng.choice([None, 0, 1])
        r = (p * 2 + (q or 0)) % 5  # determined by (p, q)
        s = rng.randint(0, 1)
        rows.append((i, p, q, r, s))
    df = spark.createDataFrame(rows, "id int, p int, q int, r int, s int")
    got = {(tuple(x.lhs), x.rhs): x.status for x in D.classify_dependencies(df, key="id", screen_rows=10).collect()}
    for (lhs, rhs), status in got.items():
        holds = brute_holds(rows, cols, lhs, rhs)
        if len(lhs) == 2 and "id" in lhs:
            assert status == "trivial"
        elif len(lhs) == 2 and any(brute_holds(rows, cols, (c,), rhs) for c in lhs):
            assert status == "pruned"
        else:
            assert status == ("valid" if holds else "invalid"), (lhs, rhs)
    assert got[(("p", "q"), "r")] == "valid"


@pytest.mark.parametrize("share,sample", [(0.02, 3000), (0.9, 12), (0.9, 3000)])
def test_left_sides_of_any_size_equal_brute_force(spark, monkeypatch, share, sample):
    """Rows are dealt by columns or compared in place; a small sample leaves more to refute on all rows."""
    monkeypatch.setattr(agreement, "MAX_SHARE", share)
    monkeypatch.setattr(agreement, "SAMPLE_ROWS", sample)
    rng = random.Random(8)
    rows = []
    for i in range(90):
        a, b, c, d = (rng.choice([None, 0, 1, 2]) for _ in range(4))
        e = None if a is None or b is None else (a + b + (c or 0)) % 3  # on a, b and c
        rows.append((i if i else None, a, b, c, d, e, str(((a or 0) + (d or 0)) % 2), "k"))
    rows += [(*rows[5][:1], *rows[7][1:])]
    cols = ["id", "a", "b", "c", "d", "e", "f.g", "k"]
    df = spark.createDataFrame(rows, "id int, a int, b int, c int, d int, e int, `f.g` string, k string").repartition(3)
    for max_lhs in (3, 4, None):
        minimal, keys = set(), []
        for size in range(1, (max_lhs or len(cols)) + 1):
            for lhs in combinations(cols, size):
                if len({tuple(r[cols.index(c)] for c in lhs) for r in rows}) == len(rows):
                    keys.append(set(lhs))
                minimal |= {(lhs, rhs) for rhs in set(cols) - set(lhs) - {"d"} if brute_holds(rows, cols, lhs, rhs)
                            and not any((part, rhs) in minimal for n in range(1, size) for part in combinations(lhs, n))}
        assert as_set(D.discover_dependencies(df, None, ["d"], max_lhs=max_lhs)) == minimal
        outside = {(lhs, rhs) for lhs, rhs in minimal if not any(key <= set(lhs) for key in keys)}
        assert as_set(D.normal_form_violations(df, ["d"], max_lhs)) == outside


def test_larger_left_sides_are_classified_like_pairs(spark):
    df = spark.createDataFrame(FIXTURE, FIXTURE_SCHEMA)
    status = {(tuple(r.lhs), r.rhs): r.status for r in D.classify_dependencies(df, key="ID", max_lhs=3).collect()}
    pairs = {(tuple(r.lhs), r.rhs): r.status for r in D.classify_dependencies(df, key="ID").collect()}
    assert {c: s for c, s in status.items() if len(c[0]) < 3} == pairs
    assert status[("a", "b", "c"), "n"] == "pruned" and status[("id", "a", "b"), "c"] == "trivial"
    assert status[("a", "k", "n"), "b"] == "invalid"


def test_most_left_sides_are_refuted_before_all_rows_are_dealt(spark, monkeypatch):
    from fareline.operators import agreement

    tried = []
    for name in ("_searched", "_searched_in_place"):
        def search(rows, *args, original=getattr(agreement, name)):
            tried.append((rows.count(), len(args[-1])))
            return original(rows, *args)
        monkeypatch.setattr(agreement, name, search)
    monkeypatch.setattr(agreement, "SAMPLE_ROWS", 30)
    df = spark.range(4000).selectExpr(
        "id % 50 as a", "cast(id % 7 as decimal(12,2)) / 4 as b", "if(id % 11 = 0, null, id % 11) as c",
        "concat(id % 50 % 5, 'x') as d", "cast(id % 13 as int) as e", "id * 7919 % 4001 % 3 = 0 as f")
    found, on_all_rows = [], []
    for rows in (10**9, 1000):
        monkeypatch.setattr(agreement, "SCREEN_ROWS", rows)
        tried.clear()
        found.append(as_set(D.discover_dependencies(df, max_lhs=None)))
        on_all_rows.append(sum(sides for count, sides in tried if count == 4000))
    assert found[0] == found[1] and (("a",), "d") in found[0]
    assert on_all_rows[1] < on_all_rows[0]


def test_tables_with_one_row_or_none(spark):
    df = spark.createDataFrame([(1, "x", None)], "a int, b string, c int")
    assert len(as_set(D.discover_dependencies(df, max_lhs=3))) == 6
    assert as_set(D.normal_form_violations(df)) == set() == as_set(D.normal_form_violations(df.limit(0)))


def test_partition_counts_treat_null_as_value(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "x")], "a int, b string")
    counts = {tuple(r.columns): r.n_classes for r in D.partition_counts(df).collect()}
    assert counts == {("a",): 3, ("b",): 2, ("a", "b"): 3}


def test_combinations_are_counted_without_a_copy_of_each_row_per_column_set(spark, monkeypatch):
    rows = [(i, i % 7, None if i % 5 == 0 else i % 3 / 2, [-0.0, 0.0, float("nan")][i % 3], f"t{i % 11}") for i in range(500)]
    df = spark.createDataFrame(rows, "id long, a int, b double, c double, d string")
    expected = {s: df.select(*s).distinct().count() for k in (1, 2, 3) for s in combinations(df.columns, k)}
    wide = []
    counted = D.class_counts
    monkeypatch.setattr(D, "class_counts", lambda df, sets, *rest: wide.extend(s for s in sets if "id" not in s) or counted(df, sets, *rest))
    assert {tuple(r.columns): r.n_classes for r in D.partition_counts(df, max_size=3).collect()} == expected
    assert not wide
    # Columns with too many values to number them are counted by grouping.
    monkeypatch.setattr(value_combinations, "NUMBERED_VALUES", 5)
    assert {tuple(r.columns): r.n_classes for r in D.partition_counts(df, max_size=3).collect()} == expected
    assert wide


def test_check_dependency_counts_violating_groups(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (2, None), (3, None), (3, "c")], "x int, y string")
    row = D.check_dependency(df, ["x", "x"], "y").first()
    assert (row.holds, row.violating_groups) == (False, 2)


def test_key_ordered_slice_and_sample(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "key").repartition(5)
    sliced = [r.key for r in D.key_ordered_slice(df, "key", limit=10, offset=5).collect()]
    assert sorted(sliced) == list(range(5, 15))
    sample = D.uniform_sample(df, 7).collect()
    assert len(sample) == 7 and len({r.key for r in sample}) == 7
    assert D.uniform_sample(df, 100).count() == 50


@pytest.mark.parametrize("offset,limit", [(0, 30), (995, 3), (4321, 1234), (9990, 50), (10000, 5), (3, 0), (0, 20000)])
def test_slices_far_into_the_table(spark, offset, limit):
    keys = sorted(i * i % 1_000_003 - 500 for i in range(1, 10001))
    df = spark.createDataFrame([(k, -k) for k in keys], "key long, other long").repartition(7)
    sliced = D.key_ordered_slice(df, "key", limit, offset, top_rows=20)
    assert sorted(tuple(r) for r in sliced.collect()) == [(k, -k) for k in keys[offset:offset + limit]]


def test_far_slice_needs_a_unique_key(spark):
    with pytest.raises(ValueError, match="repeats"):
        D.key_ordered_slice(spark.range(1000).selectExpr("1 as key"), "key", 10, 500, top_rows=20)


def test_sampled_screen_keeps_every_true_dependency(spark, sf0001):
    trip = catalog.build_star(spark, sf0001).trip
    full = as_set(D.holding_dependencies(trip, ["mtatax", "improvementsurcharge"]))
    screened = as_set(catalog.sampled_dependencies(spark, sf0001, n=300))
    assert full <= screened


def test_report_names_every_candidate_and_stores_the_lists(spark, scratch):
    df = spark.createDataFrame(FIXTURE, FIXTURE_SCHEMA)
    out = f"{scratch}/report"
    lines = {(r.table_name, r.status, r.line) for r in D.dependency_report({"t": (df, "id")}, ["n"], out).collect()}
    assert ("t", "valid", "a, b -> c") in lines and ("t", "trivial", "id, a -> b") in lines
    assert ("t", "pruned", "a, b -> k") in lines and ("t", "invalid", "a -> b") in lines
    assert len(lines) == 5 * 5 + 5 * 10  # five right sides (never n), one or two of the other five columns
    stored = {(r.table_name, r.status, r.value) for r in spark.read.text(out).collect()}
    assert stored == {x for x in lines if x[1] in ("valid", "pruned")}


def test_slice_equals_brute_force(spark, sf0001):
    trip = catalog.build_star(spark, sf0001).trip
    cols, rows = trip.columns, [tuple(r) for r in trip.orderBy("id").limit(70).collect()][30:]
    want = set()
    for rhs in set(cols) - set(S.FD_EXCLUDED_RHS):
        others = [c for c in cols if c != rhs]
        single = {c for c in others if brute_holds(rows, cols, (c,), rhs)}
        want |= {((c,), rhs) for c in single}
        want |= {(pair, rhs) for pair in combinations(others, 2)
                 if "id" not in pair and not single & set(pair) and brute_holds(rows, cols, pair, rhs)}
    assert as_set(catalog.dependency_slice(spark, sf0001, limit=40, offset=30)) == want


def test_dealt_rows_are_packed_into_few_words(spark):
    import numpy as np

    from fareline.operators import agreement

    null = agreement.NULL_CODE
    rows = [(5, -3, null, 2**63 - 1, 7), (null, 900, null, -2**63, 7), (5, -3, null, null, 7), (6, null, null, 0, 7)]
    coded = spark.createDataFrame(rows, "c0 long, c1 long, c2 long, c3 long, c4 long")
    places = agreement._places(coded)
    words = np.array([list(r) for r in coded.select(*agreement._packed(coded, places)).collect()])
    assert words.shape == (4, 2)
    unpacked = agreement._unpacked(words, places)
    for column in range(5):
        codes = {r[column] for r in rows}
        assert len(set(zip([r[column] for r in rows], unpacked[:, column].tolist()))) == len(codes) == len(set(unpacked[:, column].tolist()))
