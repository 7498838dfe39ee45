"""Questions on how taxis are used: when and where they are short, busy, or could be shared."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.joins import broadcast_checked
from fareline.operators.itemsets import frequent_itemsets
from fareline.session import materialize

DAY_MICROS, HOUR_MICROS = 86_400_000_000, 3_600_000_000


def _micros(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end)


def revenue_per_taxi_hour(star) -> DataFrame:
    """Revenue, occupied hours and their ratio for each listed pickup zone and hour of day.

    A trip counts whole in the hour of its pickup.  Trips that end before they start are left out.
    """
    trips = star.timed().where("dropoff_ts >= pickup_ts").groupBy("pickuplocation", F.hour("pickup_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("tripcount"), F.sum("totalamount").cast("decimal(22,2)").alias("revenue"),
        (F.sum(_micros("pickup_ts", "dropoff_ts")) / HOUR_MICROS).cast("double").alias("occupiedhours"))
    zones = star.dimension("location").select(F.col("id").alias("pickuplocation"), "zone")
    ratio = F.try_divide(F.col("revenue").cast("double"), F.col("occupiedhours"))
    return trips.join(zones, "pickuplocation").select(
        "pickuplocation", "hour", "zone", "tripcount", "revenue", "occupiedhours", ratio.alias("revenueperhour"))


def short_hours(star) -> DataFrame:
    """``date``, ``hour`` and ``zone`` wherever more trips start than end at a listed zone in a clock hour."""
    stop = lambda place, time, change: F.struct(
        F.col(place).alias("zone"), F.to_date(time).alias("date"), F.hour(time).cast("int").alias("hour"), F.lit(change).alias("change"))
    stops = star.timed().select(F.explode(F.array(
        stop("pickuplocation", "pickup_ts", 1), stop("dropofflocation", "dropoff_ts", -1))).alias("stop")).select("stop.*")
    listed = star.dimension("location").select(F.col("id").alias("zone")).distinct()
    return stops.groupBy("date", "hour", "zone").agg(F.sum("change").alias("missing")).where("missing > 0").join(
        broadcast_checked(listed), "zone").select("date", "hour", "zone")


def zones_short_together(star, max_size: int = 3, min_support: float = 0.03) -> DataFrame:
    """Groups of up to ``max_size`` zones that are short of taxis in the same clock hours.

    The hours are baskets of the zones that are short in them; groups are the itemsets
    found in at least ``min_support`` of these hours.
    """
    baskets = materialize(short_hours(star).groupBy("date", "hour").agg(
        F.collect_list(F.col("zone").cast("string")).alias("items")), "short-hours")
    n = baskets.count()
    found = frequent_itemsets(baskets, max(1, math.ceil(Fraction(str(min_support)) * n)), max_size=max_size)
    return found.select(F.array_sort(F.transform("items", lambda z: z.cast("int"))).alias("zones"), "k",
                        F.col("freq").alias("hours"), (F.col("freq") / F.lit(max(n, 1))).cast("double").alias("support"))


def fleet_in_use(rides: DataFrame) -> DataFrame:
    """Most rides under way at once on each date, the first moment with so many, and the hours driven.

    ``rides`` has ``pickup_ts`` and ``dropoff_ts``; one lasts until just before its dropoff.
    Changes are summed by moment, then hour by hour, so no task sorts more than an hour.
    """
    midnight = F.col("date").cast("timestamp_ntz")
    last = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("dropoff_ts")))
    days = rides.where("dropoff_ts > pickup_ts").select(
        "pickup_ts", "dropoff_ts", F.explode(F.sequence(F.to_date("pickup_ts"), last)).alias("date")).select(
        "date", F.greatest(_micros(midnight, "pickup_ts"), F.lit(0)).alias("start"),
        F.least(_micros(midnight, "dropoff_ts"), F.lit(DAY_MICROS)).alias("end"))
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"), (F.col(at) * -by).alias("driven"))
    moments = days.select("date", F.explode(F.array(change("start", 1), change("end", -1))).alias("c")).groupBy("date", "c.at").agg(
        F.sum("c.by").alias("by"), F.sum("c.driven").alias("driven")).withColumn("hour", F.floor(F.col("at") / HOUR_MICROS))
    moments = materialize(moments, "fleet-changes")
    hours = moments.groupBy("date", "hour").agg(F.sum("by").alias("hour_by"), F.sum("driven").alias("hour_driven"))
    before = F.sum("hour_by").over(Window.partitionBy("date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.withColumn("before", F.coalesce(before, F.lit(0)))
    within = F.sum("by").over(Window.partitionBy("date", "hour").orderBy("at"))
    busiest = moments.join(hours.select("date", "hour", "before"), ["date", "hour"]).select(
        "date", "at", (F.col("before") + within).alias("rides")).where(F.col("at") < DAY_MICROS).groupBy("date").agg(
        F.max(F.struct("rides", (-F.col("at")).alias("earliest"))).alias("peak"))
    driven = hours.groupBy("date").agg((F.sum("hour_driven") / HOUR_MICROS).cast("double").alias("taxihours"))
    return busiest.join(driven, "date").select(
        "date", F.col("peak.rides").cast("long").alias("peaktrips"),
        F.timestamp_add("MICROSECOND", -F.col("peak.earliest"), midnight).alias("peakat"), "taxihours")


def shareable_rides(star, rides: DataFrame, minutes: int = 5) -> DataFrame:
    """How many pairs of rides from a zone to the same borough could have shared a taxi.

    Two can if their pickups are at most ``minutes`` apart; each ride shares once.  Rides
    without a larger gap between them form a chain, and every second one of a chain finds a
    partner.  Chains are built day by day and then joined over midnight, so a busy zone
    is never sorted as a whole.
    """
    boroughs = star.dimension("location").where("borough is not null").select(F.col("id").alias("dropofflocation"), F.col("borough").alias("dropoffborough"))
    route = ["pickuplocation", "dropoffborough"]
    gap = minutes * 60_000_000

    def chains(rows: DataFrame, by: list[str]) -> DataFrame:
        """Merge rows (first, last, rides) that follow each other without a larger gap."""
        order = Window.partitionBy(*by).orderBy("first")
        new = F.coalesce((_micros(F.lag("last").over(order), "first") > gap).cast("int"), F.lit(1))
        return rows.withColumn("new", new).withColumn("chain", F.sum("new").over(order)).groupBy(*by, "chain").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rides").alias("rides"))

    pickups = rides.join(boroughs, "dropofflocation").groupBy(*route, F.col("pickup_ts").alias("first")).agg(F.count(F.lit(1)).alias("rides"))
    daily = chains(pickups.withColumns({"last": F.col("first"), "day": F.to_date("first")}), [*route, "day"])
    return chains(daily.drop("day", "chain"), route).groupBy(*route).agg(
        F.sum("rides").cast("long").alias("tripcount"), F.sum(F.floor(F.col("rides") / 2)).cast("long").alias("sharedrides"))
