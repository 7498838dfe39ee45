"""The analytical queries over the star schema.

Each function takes a :class:`~fareline.plans.star.Star` and returns a
DataFrame; joins are inner, dimensions are broadcast after a size check, and
"rows holding their group's maximum" use a rank window partitioned by the
group (never a single-partition window).  Money sums stay exact decimals;
means are exact decimal sums divided by the non-null count, as double.

Ordering: every result is sorted as its question asks, with the group keys as
tie-breakers so the order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.columns import exact_mean


def _daytype():
    return F.when(F.col("isweekend"), F.lit("weekend")).otherwise(F.lit("weekday"))


def _with_pickup_location(star, df: DataFrame, cols=("borough", "zone")) -> DataFrame:
    loc = star.dimension("location").select(F.col("id").alias("_loc_id"), *cols)
    return df.join(loc, F.col("pickuplocation") == F.col("_loc_id")).drop("_loc_id")


def keep_group_maximum(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rows whose ``value_col`` equals the maximum of their group; ties all stay.

    Rows with a NULL group key or value never match, as with a correlated
    ``x = (SELECT MAX(x) ...)`` subquery.
    """
    clean = df.filter(F.col(value_col).isNotNull())
    for c in group_cols:
        clean = clean.filter(F.col(c).isNotNull())
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return clean.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def fare_by_weekday(star) -> DataFrame:
    """Total fare per pickup day of week (Monday 0), negative fares included."""
    return (
        star.timed()
        .groupBy("dayofweek")
        .agg(F.sum("fareamount").alias("totalfareamount"))
        .orderBy("dayofweek")
    )


def tip_by_borough(star) -> DataFrame:
    """Mean tip per pickup borough (NULL borough is a group), highest first."""
    df = _with_pickup_location(star, star.trip.select("pickuplocation", "tipamount"), ("borough",))
    return (
        df.groupBy("borough")
        .agg(exact_mean("tipamount").alias("avgtipamount"))
        .orderBy(F.col("avgtipamount").desc_nulls_last(), F.col("borough").asc_nulls_first())
    )


def trips_by_payment(star) -> DataFrame:
    """Trips per payment description, most first; unlisted codes drop out."""
    pay = star.dimension("payment").select(F.col("id").alias("_pid"), F.col("description").alias("paymenttype"))
    df = star.trip.select("paymenttype").withColumnRenamed("paymenttype", "_code")
    return (
        df.join(pay, F.col("_code") == F.col("_pid"))
        .groupBy("paymenttype")
        .agg(F.count(F.lit(1)).alias("tripcount"))
        .orderBy(F.col("tripcount").desc(), "paymenttype")
    )


def trips_by_daytype(star) -> DataFrame:
    """Trips on weekdays versus weekends."""
    return (
        star.timed()
        .groupBy(_daytype().alias("daytype"))
        .agg(F.count(F.lit(1)).alias("tripcount"))
        .orderBy("daytype")
    )


def top_zone_by_borough_day(star) -> DataFrame:
    """Pickup zone(s) with the largest total earnings per borough and day of week.

    Zones are grouped by name, so ids sharing a name merge; ties all stay;
    NULL boroughs are dropped.
    """
    df = _with_pickup_location(star, star.timed().select("pickuplocation", "dayofweek", "totalamount"))
    earnings = df.groupBy("borough", "zone", "dayofweek").agg(F.sum("totalamount").alias("totalearnings"))
    return keep_group_maximum(earnings, ["borough", "dayofweek"], "totalearnings").orderBy(
        "dayofweek", F.col("totalearnings").desc(), "borough", F.col("zone").asc_nulls_first()
    )


def averages_by_payment_rate(star) -> DataFrame:
    """Mean distance and fare per (payment, rate code) description pair, lowest mean fare first."""
    pay = star.dimension("payment").select(F.col("id").alias("_pid"), F.col("description").alias("paymenttype"))
    rate = star.dimension("ratecode").select(F.col("id").alias("_rid"), F.col("description").alias("ratecode"))
    df = star.trip.select(
        F.col("paymenttype").alias("_pcode"), F.col("ratecode").alias("_rcode"), "tripdistance", "fareamount"
    )
    return (
        df.join(pay, F.col("_pcode") == F.col("_pid"))
        .join(rate, F.col("_rcode") == F.col("_rid"))
        .groupBy("paymenttype", "ratecode")
        .agg(exact_mean("tripdistance").alias("avgtripdistance"), exact_mean("fareamount").alias("avgfareamount"))
        .orderBy(F.col("avgfareamount").asc_nulls_last(), "paymenttype", "ratecode")
    )


def hourly_pickups(star) -> DataFrame:
    """Trips per (pickup borough, day type, pickup hour)."""
    df = _with_pickup_location(star, star.timed().select("pickuplocation", "isweekend", "pickup_ts"), ("borough",))
    return df.groupBy(
        "borough", _daytype().alias("daytype"), F.hour("pickup_ts").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("tripcount"))


def peak_hours(star, per_daytype: bool = True) -> DataFrame:
    """Busiest pickup hour(s) per borough and day type; ties all stay.

    With ``per_daytype=False`` the maximum is taken per borough across both
    day types, as the original SQL literally computes.
    """
    groups = ["borough", "daytype"] if per_daytype else ["borough"]
    return keep_group_maximum(hourly_pickups(star), groups, "tripcount").orderBy("borough", "daytype", "hour")


def route_revenue(star, trips: DataFrame | None = None) -> DataFrame:
    """Revenue per (pickup zone name, dropoff zone name); NULL names form groups.

    Trips are summed by zone id first, so that names are joined to few rows.
    """
    trips = star.trip if trips is None else trips
    loc = star.dimension("location")
    origin = loc.select(F.col("id").alias("_oid"), F.col("zone").alias("originzone"))
    dest = loc.select(F.col("id").alias("_did"), F.col("zone").alias("destzone"))
    return (
        trips.groupBy("pickuplocation", "dropofflocation")
        .agg(F.sum("totalamount").alias("revenue"))
        .join(origin, F.col("pickuplocation") == F.col("_oid"))
        .join(dest, F.col("dropofflocation") == F.col("_did"))
        .groupBy("originzone", "destzone")
        .agg(F.sum("revenue").cast("decimal(22,2)").alias("totalrevenue"))
    )


def top_k_routes(routes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes with the largest revenue, ties by origin then destination name, NULL first."""
    order = [
        F.col("totalrevenue").desc_nulls_last(),
        F.col("originzone").asc_nulls_first(),
        F.col("destzone").asc_nulls_first(),
    ]
    return routes.orderBy(*order).limit(k)


def top_routes(star, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue routes between zone names (ids sharing a name merge)."""
    return top_k_routes(route_revenue(star), k)


def monthly_trend(star) -> DataFrame:
    """Trips, revenue and mean tip per pickup month; empty months are absent."""
    return (
        star.timed()
        .groupBy(F.trunc("pickupdate", "month").alias("monthyear"))
        .agg(
            F.count(F.lit(1)).alias("tripcount"),
            F.sum("totalamount").alias("totalrevenue"),
            exact_mean("tipamount").alias("avgtipamount"),
        )
        .orderBy("monthyear")
    )


def congestion_impact(star) -> DataFrame:
    """Trips and revenue with a congestion surcharge (> 0) and without (zero, negative or NULL)."""
    status = F.when(F.col("congestionsurcharge") > 0, F.lit("with surcharge")).otherwise(F.lit("no surcharge"))
    return (
        star.trip.groupBy(status.alias("surchargestatus"))
        .agg(
            F.count(F.lit(1)).alias("tripcount"),
            F.sum("totalamount").alias("totalrevenue"),
            exact_mean("totalamount").alias("avgtriprevenue"),
        )
        .orderBy(F.col("tripcount").desc(), "surchargestatus")
    )


def top_zones_by_fare(star, k: int = 5) -> DataFrame:
    """The ``k`` pickup zones with the highest mean fare; ties by zone id."""
    loc = star.dimension("location").select(F.col("id").alias("_lid"), "zone")
    by_zone = star.trip.groupBy("pickuplocation").agg(exact_mean("fareamount").alias("avgfareamount"))
    return (
        by_zone.join(loc, F.col("pickuplocation") == F.col("_lid"))
        .select("pickuplocation", "zone", "avgfareamount")
        .orderBy(F.col("avgfareamount").desc_nulls_last(), "pickuplocation")
        .limit(k)
    )


def duration_by_weekday(star) -> DataFrame:
    """Mean wall-clock trip duration in whole seconds per pickup day of week."""
    seconds = F.timestamp_diff("SECOND", F.col("pickup_ts"), F.col("dropoff_ts"))
    return (
        star.timed()
        .groupBy("dayofweek")
        .agg(F.avg(seconds.cast("double")).alias("avgdurationseconds"), F.count(F.lit(1)).alias("trips"))
        .orderBy("dayofweek")
    )


def flag_rush_hour(trip_time: DataFrame, weekdays=(0, 1, 2, 3, 4), hours=(7, 8, 9, 16, 17, 18, 19)) -> DataFrame:
    """Each trip_time row's id with a flag for a pickup in weekday rush hours."""
    flag = F.col("dayofweek").isin(*weekdays) & F.hour("pickup_ts").isin(*hours)
    return trip_time.select("tripid", F.coalesce(flag, F.lit(False)).alias("isrushhour"))


def approx_top_routes(star, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue routes, estimated cheaply for very large trip sets.

    Revenue is summed per (pickup id, dropoff id) in double precision, which
    keeps the map-side partial sums in fixed-width registers (no decimal
    overflow checks) and needs only one row per id pair and task in the
    shuffle; names are attached afterwards from the broadcast zone list and
    merged.  The state is bounded by the number of zone pairs, so no sampling
    is needed, and the estimates differ from the exact sums only by
    floating-point rounding.
    """
    by_ids = star.trip.groupBy("pickuplocation", "dropofflocation").agg(
        F.sum(F.col("totalamount").cast("double")).alias("_revenue")
    )
    loc = star.dimension("location")
    origin = loc.select(F.col("id").alias("_oid"), F.col("zone").alias("originzone"))
    dest = loc.select(F.col("id").alias("_did"), F.col("zone").alias("destzone"))
    routes = (
        by_ids.join(origin, F.col("pickuplocation") == F.col("_oid"))
        .join(dest, F.col("dropofflocation") == F.col("_did"))
        .groupBy("originzone", "destzone")
        .agg(F.round(F.sum("_revenue"), 2).cast("decimal(22,2)").alias("totalrevenue"))
    )
    return top_k_routes(routes, k)
