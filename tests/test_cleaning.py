"""Cleaning rules, key checks and cascade, compared with reference SQL and hand-made edge rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fareline.operators import cleaning
from fareline.operators import cleaning_sql as Q
from fareline.plans import catalog
from tests.helpers import assert_same_rows

CASES = [
    ("drop_null_locations", Q.DROP_NULL_LOCATIONS_SQL),
    ("drop_duplicate_zones", Q.DROP_DUPLICATE_ZONES_SQL),
    ("drop_inverted_times", Q.DROP_INVERTED_TIMES_SQL),
    ("drop_invalid_trips", Q.DROP_INVALID_TRIPS_SQL),
    ("drop_outliers", Q.DROP_OUTLIERS_SQL),
    ("clean_with_audit", Q.CLEAN_WITH_AUDIT_SQL),
    ("check_primary_keys", Q.CHECK_PRIMARY_KEYS_SQL),
    ("check_foreign_keys", Q.CHECK_FOREIGN_KEYS_SQL),
    ("cascade_deletes", Q.CASCADE_DELETES_SQL),
    ("cleaned_monthly_trend", Q.CLEANED_MONTHLY_TREND_SQL),
    ("cleaned_top_routes", Q.CLEANED_TOP_ROUTES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, odd), odd, sql)


def test_duplicate_zones_remove_every_copy(spark):
    loc = spark.createDataFrame(
        [(1, "A", "x"), (2, "A", "x"), (3, "B", "x"), (4, "A", None), (5, "A", None)], "id int, borough string, zone string"
    )
    assert sorted(r.id for r in cleaning.drop_duplicate_zones(loc).collect()) == [3, 4, 5]
    both = cleaning.drop_duplicate_zones(cleaning.drop_null_locations(loc))
    assert [r.id for r in both.collect()] == [3]


def test_inverted_times_keep_equal_and_null(spark):
    base = dt.datetime(2024, 1, 1, 23, 59, 59)
    rows = [
        (1, base, base - dt.timedelta(seconds=1)),
        (2, base, base),
        (3, base, base + dt.timedelta(seconds=2)),
        (4, base, None),
    ]
    df = spark.createDataFrame(rows, "tripid long, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")
    assert sorted(r.tripid for r in cleaning.drop_inverted_times(df).collect()) == [2, 3, 4]


def test_invalid_trips_null_comparison_keeps_row(spark):
    rows = [(1, 0, "1", "1"), (2, 1, "-1", "1"), (3, 1, "1", "-1"), (4, 1, "0", "0"), (5, None, "1", "1")]
    df = spark.createDataFrame(
        [(i, p, Decimal(d), Decimal(f)) for i, p, d, f in rows],
        "id long, passengercount int, tripdistance decimal(12,2), fareamount decimal(12,2)",
    )
    assert sorted(r.id for r in cleaning.drop_invalid_trips(df).collect()) == [4, 5]


def test_cleaning_is_idempotent(spark, sf0001):
    star = cleaning.clean_star(catalog.build_star(spark, sf0001))
    _, audit = cleaning.clean_with_audit(star)
    assert all(r.deleted == 0 for r in audit.collect())


def test_kept_plus_deleted_equals_input(spark, sf0001):
    star = catalog.build_star(spark, sf0001)
    before = {t: getattr(star, t).count() for t in ("location", "trip_time", "trip")}
    cleaned, audit = cleaning.clean_with_audit(star)
    deleted = {}
    for row in audit.collect():
        if row.table_name is not None:
            deleted[row.table_name] = deleted.get(row.table_name, 0) + row.deleted
    for table, n in before.items():
        assert getattr(cleaned, table).count() + deleted[table] == n
    total = [r.deleted for r in audit.collect() if r.rule == "total"][0]
    assert total == sum(deleted.values())


def test_cascade_leaves_no_dangling_location_reference(spark, sf0001):
    from fareline.operators import integrity

    star = cleaning.cascade_deletes(cleaning.clean_star(catalog.build_star(spark, sf0001)))
    violations = integrity.check_foreign_keys(integrity.star_tables(star))
    assert violations.filter("reference LIKE 'trip.%location'").count() == 0
