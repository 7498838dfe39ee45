"""Reports against reference SQL, and hand-made cases with expected answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareline import schema as S
from fareline.operators import analytics as A
from fareline.operators import cleaning as Cl
from fareline.operators import reports_sql
from fareline.operators.ingest import build_trip_time
from fareline.plans import catalog
from fareline.plans.jobs import load_monthly_files
from fareline.plans.star import Star, build_star, read_star, write_star
from fareline.sources.csv_io import write_csv
from fareline.sources.monthly import read_monthly_files
from tests.helpers import assert_same_rows

REPORTS = [
    ("fare_per_mile_by_zone", reports_sql.FARE_PER_MILE_BY_ZONE_SQL),
    ("zone_hourly_balance", reports_sql.ZONE_HOURLY_BALANCE_SQL),
    ("fare_distribution", reports_sql.FARE_DISTRIBUTION_SQL),
    ("charge_mismatch_report", reports_sql.CHARGE_MISMATCH_SQL),
    ("late_delivery_report", reports_sql.LATE_DELIVERY_SQL),
    ("drop_double_metered", reports_sql.DROP_DOUBLE_METERED_SQL),
]


@pytest.mark.parametrize("name,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_reports_match_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, sf001), sf001, sql)


def test_accepted_deliveries_add_up(spark, sf0001):
    rows = catalog.accept_deliveries(spark, sf0001).collect()
    delivered = catalog.read_trip_files(spark, sf0001)
    assert sum(r["delivered"] for r in rows) == delivered.count()
    assert sum(r["redelivered"] for r in rows) == delivered.count() - delivered.select(*S.DELIVERY_KEY).distinct().count()
    for r in rows:
        once = r["delivered"] - r["redelivered"]
        assert max(r["incomplete"], r["inverted"], r["invalid"], r["unlisted"]) <= once - r["accepted"]
        assert once - r["accepted"] <= r["incomplete"] + r["inverted"] + r["invalid"] + r["unlisted"]


def small_star(spark, trips, zones):
    """A star of made-up trips (zone, pickup time, total) and zones (id, borough, name)."""
    rows = [(i, zone, Decimal(total), time, time) for i, (zone, time, total) in enumerate(trips)]
    keyed = spark.createDataFrame(rows, "id long, pickuplocation int, totalamount decimal(12,2), pickup_ts timestamp_ntz, "
                                        "dropoff_ts timestamp_ntz")
    for name, _, kind in S.TRIP_COLUMNS:
        if name not in keyed.columns:
            keyed = keyed.withColumn(name, F.lit(None).cast(kind))
    location = spark.createDataFrame(zones, "id int, borough string, zone string")
    codes = spark.createDataFrame([(1, "one")], "id int, description string")
    return Star(location=location, ratecode=codes, payment=codes, vendor=codes, keyed=keyed)


MONDAY, SATURDAY = dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 6)


def test_best_earning_zones_keep_ties_and_leave_out_unnamed_boroughs(spark):
    star = small_star(spark, [(1, MONDAY, 30), (2, MONDAY, 10), (2, MONDAY, 20), (3, MONDAY, 29), (4, MONDAY, 99), (3, SATURDAY, 1)],
                      [(1, "North", "a"), (2, "North", "b"), (3, "North", "c"), (4, None, "d")])
    found = {tuple(r) for r in A.top_zone_by_borough_day(star).collect()}
    assert found == {("North", "a", 0, Decimal(30)), ("North", "b", 0, Decimal(30)), ("North", "c", 5, Decimal(1))}


def test_busiest_hours_in_both_readings(spark):
    counts = {(MONDAY, 8): 5, (MONDAY, 9): 5, (MONDAY, 17): 3, (SATURDAY, 22): 2, (SATURDAY, 23): 1}
    trips = [(1, day.replace(hour=hour), 1) for (day, hour), n in counts.items() for _ in range(n)]
    star = small_star(spark, trips, [(1, "North", "a")])
    assert [r["hour"] for r in A.peak_hours(star).collect()] == [8, 9, 22]
    assert [r["hour"] for r in A.peak_hours(star, per_daytype=False).collect()] == [8, 9]


def test_times_of_day_do_not_depend_on_the_session_zone(spark):
    """02:30 did not exist in New York on that day."""
    time = dt.datetime(2023, 3, 12, 2, 30)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = build_trip_time(small_star(spark, [(1, time, 1)], [(1, "North", "a")]).keyed).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row["pickuptime"], row["dropofftime"]) == ("02:30:00", "02:30:00")


def test_csv_keeps_spaces(spark, scratch):
    rows = spark.createDataFrame([(1, " a b ")], "id int, zone string")
    write_csv(rows, f"{scratch}/csv")
    assert spark.read.schema(rows.schema).option("header", True).csv(f"{scratch}/csv").collect() == rows.collect()


def test_no_time_row_outlives_its_trip(spark, sf0001, scratch):
    fresh = build_star(spark, sf0001)
    write_star(fresh, scratch)
    for star in (fresh, read_star(spark, scratch)):
        clean = Cl.cascade_deletes(Cl.clean_star(star))
        assert clean.trip_time.join(clean.trip, F.col("tripid") == F.col("id"), "left_anti").count() == 0


def test_monthly_files_with_different_schemas(spark, sf0001, scratch):
    trips = spark.read.parquet(f"{sf0001}/taxi_trips.parquet").drop(*S.DELIVERY_KEY).na.drop().limit(30).coalesce(1)
    kinds = {"a": trips, "b": trips.withColumnRenamed("Airport_fee", "airport_fee").withColumn(
        "passenger_count", F.col("passenger_count").cast("long")), "c": trips.drop("Airport_fee")}
    for name, rows in kinds.items():
        rows.write.parquet(f"{scratch}/in/{name}")
    loaded = None
    for name in kinds:
        own = read_monthly_files(spark, f"{scratch}/in/{name}")
        assert sorted(r["row_in_file"] for r in own.collect()) == list(range(30))
        loaded = own if loaded is None else loaded.unionByName(own)
    together = load_monthly_files(spark, f"{scratch}/in/*", f"{scratch}/out")
    assert together.count() == 90 and together.select("id").distinct().count() == 90
    assert together.filter("airportfee is null").count() == 30 and together.filter("passengercount is null").count() == 0
    assert loaded.count() == spark.read.parquet(f"{scratch}/out/trip_time").count()
    with pytest.raises(ValueError, match="airport_fee"):
        read_monthly_files(spark, f"{scratch}/in/c", strict=True)
