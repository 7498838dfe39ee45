"""Star-schema build and analytical queries, compared with reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareline import schema as S

from fareline.operators import analytics as A
from fareline.plans.star import Star


@pytest.fixture(scope="module")
def week(spark):
    """Made-up trips: day of May 2023 (1 is a Monday), zone, payment, rate, fare, tip and distance."""
    rows = [(1, 10, 1, 1, "10.00", "1.00", "2.00"), (1, 11, 2, 1, "-4.50", "0.00", "1.00"), (3, 12, 1, 2, "20.25", "3.50", None),
            (6, 10, 1, 1, "30.00", "2.00", "5.00"), (7, 99, 1, 2, None, "9.00", "8.00"), (7, 12, 0, 1, "7.00", None, "3.00"),
            (7, None, 2, 9, "1.00", "4.00", "1.00")]
    values = [(i, dt.datetime(2023, 5, day, 23, 59), zone, payment, rate, *(None if x is None else Decimal(x) for x in money))
              for i, (day, zone, payment, rate, *money) in enumerate(rows)]
    keyed = spark.createDataFrame(values, "id long, pickup_ts timestamp_ntz, pickuplocation int, paymenttype int, ratecode int, "
                                          "fareamount decimal(12,2), tipamount decimal(12,2), tripdistance decimal(12,2)")
    keyed = keyed.withColumn("dropoff_ts", F.timestamp_add("HOUR", F.lit(1), F.col("pickup_ts")))
    for name, _, kind in S.TRIP_COLUMNS:
        if name not in keyed.columns:
            keyed = keyed.withColumn(name, F.lit(None).cast(kind))
    places = spark.createDataFrame([(10, "North", "a"), (11, "North", "b"), (12, None, "c")], "id int, borough string, zone string")
    codes = lambda *names: spark.createDataFrame(list(enumerate(names, 1)), "id int, description string")
    return Star(location=places, ratecode=codes("standard", "airport"), payment=codes("card", "cash"), vendor=codes("v"), keyed=keyed)


def answer(df):
    return [tuple(r) for r in df.collect()]


def test_money_by_day_and_place(week):
    assert answer(A.fare_by_weekday(week)) == [(0, Decimal("5.50")), (2, Decimal("20.25")), (5, Decimal("30.00")), (6, Decimal("8.00"))]
    # Trips from unlisted or missing zones belong to no borough; a missing tip is no tip of zero.
    assert answer(A.tip_by_borough(week)) == [(None, 3.5), ("North", 1.0)]


def test_trips_by_kind(week):
    assert answer(A.trips_by_payment(week)) == [("card", 4), ("cash", 2)]
    assert answer(A.trips_by_daytype(week)) == [("weekday", 3), ("weekend", 4)]


def test_averages_leave_out_what_is_missing(week):
    assert answer(A.averages_by_payment_rate(week)) == [
        ("cash", "standard", 1.0, -4.5), ("card", "standard", 3.5, 20.0), ("card", "airport", 8.0, 20.25)]
