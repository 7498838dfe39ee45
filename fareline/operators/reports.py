"""Reports on pricing, on the balance of taxis, and on what the delivery files hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline import schema as S
from fareline.functions.joins import broadcast_checked
from fareline.operators.cleaning import inverted_time_condition, invalid_trip_condition
from fareline.operators.ingest import delivery_rows, drop_copies

#: Charges that a trip's total is meant to be the sum of.
CHARGES = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "Airport_fee"]
PERCENTILES = (5, 25, 50, 75, 95)


def fare_per_mile_by_zone(star) -> DataFrame:
    """Mean of fare per mile of each listed pickup zone, over trips of positive distance, each weighing the same."""
    per_mile = F.col("fareamount").cast("double") / F.col("tripdistance").cast("double")
    by_zone = star.trip.filter(F.col("tripdistance") > 0).groupBy("pickuplocation").agg(
        F.count(F.lit(1)).alias("tripcount"), F.avg(per_mile).alias("avgfarepermile"))
    zones = star.dimension("location").select(F.col("id").alias("pickuplocation"), "zone")
    return by_zone.join(zones, "pickuplocation").select("pickuplocation", "zone", "tripcount", "avgfarepermile")


def zone_hourly_balance(star) -> DataFrame:
    """Pickups, dropoffs and their difference per listed zone, day type and hour, each stop by its own time."""
    def stop(location: str, time: str, pickup: int):
        return F.struct(
            F.col(location).alias("location"),
            F.when(F.weekday(F.to_date(time)) >= 5, "weekend").otherwise("weekday").alias("daytype"),
            F.hour(time).cast("int").alias("hour"), F.lit(pickup).alias("pickup"))

    stops = star.timed().select(F.explode(F.array(
        stop("pickuplocation", "pickup_ts", 1), stop("dropofflocation", "dropoff_ts", 0))).alias("stop")).select("stop.*")
    counted = stops.groupBy("location", "daytype", "hour").agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs"))
    zones = star.dimension("location").select(F.col("id").alias("location"), "zone")
    return counted.join(zones, "location").select(
        "location", "daytype", "hour", "zone", "pickups", "dropoffs", (F.col("dropoffs") - F.col("pickups")).alias("balance"))


def fare_distribution(star) -> DataFrame:
    """Lowest, highest and percentile fares per pickup borough; every one is a fare that occurs.

    Trips are counted by borough and fare first, so the running counts see each
    fare once and not each trip.
    """
    places = star.dimension("location").select(F.col("id").alias("pickuplocation"), "borough")
    fares = star.trip.groupBy("pickuplocation", "fareamount").agg(F.count(F.lit(1)).alias("n")).join(
        places, "pickuplocation").groupBy("borough", "fareamount").agg(F.sum("n").alias("n")).filter("fareamount is not null")
    upto = F.sum("n").over(Window.partitionBy("borough").orderBy("fareamount"))
    ranked = fares.withColumns({"upto": upto, "total": F.sum("n").over(Window.partitionBy("borough"))})
    return ranked.groupBy("borough").agg(
        F.sum("n").alias("tripcount"), F.min("fareamount").alias("minfare"),
        *[F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("fareamount"))).alias(f"p{p:02d}") for p in PERCENTILES],
        F.max("fareamount").alias("maxfare"))


def charge_mismatches(delivered: DataFrame) -> DataFrame:
    """Delivered rows whose total is not the sum of their charges, compared in cents.

    A row that lacks a charge can't be checked and is left out.
    """
    cents = lambda name: F.when(~F.isnan(name), F.col(name)).cast("decimal(12,2)")
    charges = sum((cents(c) for c in CHARGES[1:]), cents(CHARGES[0])).cast("decimal(14,2)")
    rows = drop_copies(delivered.select(*S.DELIVERY_KEY, "total_amount", *CHARGES), S.DELIVERY_KEY)
    return rows.select(*S.DELIVERY_KEY, cents("total_amount").alias("total"), charges.alias("charges")).withColumn(
        "difference", (F.col("total") - F.col("charges")).cast("decimal(14,2)")).filter("difference <> 0")


def mismatches_by_file(mismatches: DataFrame) -> DataFrame:
    """Number of mismatches of each delivery file and the sum of their differences."""
    return mismatches.groupBy("file_name").agg(F.count(F.lit(1)).alias("mismatches"), F.sum("difference").alias("difference"))


def late_deliveries(delivered: DataFrame) -> DataFrame:
    """Rows per delivery file and days between the pickup and the file's month: positive before it, negative after.

    Rows within the month are not counted, nor are files whose name holds no month.
    """
    rows = drop_copies(delivered.select(*S.DELIVERY_KEY, "tpep_pickup_datetime"), S.DELIVERY_KEY)
    named = F.regexp_extract("file_name", r"(\d{4}-(0[1-9]|1[0-2]))", 1)
    first = F.when(named != "", F.to_date(F.concat(named, F.lit("-01"))))
    picked = F.to_date("tpep_pickup_datetime")
    late = F.when(picked < first, F.datediff(first, picked)).when(
        picked > F.last_day(first), F.datediff(F.last_day(first), picked))
    return rows.select("file_name", late.cast("int").alias("dayslate")).filter("dayslate is not null").groupBy(
        "file_name", "dayslate").agg(F.count(F.lit(1)).alias("rowcount"))


FAULTS = ["incomplete", "inverted", "invalid", "unlisted"]


def accept_deliveries(delivered: DataFrame, location: DataFrame, out_root: str) -> DataFrame:
    """Sort delivered rows into sound and faulty ones and count both per delivery file.

    ``delivered`` holds all rows with a ``complete`` flag.  Below ``out_root``,
    ``accepted`` gets the sound trips and ``faulty`` the others with all their
    ``faults``; incomplete rows are not checked further.  A row delivered again
    counts in ``delivered`` and ``redelivered`` only.
    """
    spark = delivered.sparkSession
    listed = broadcast_checked(location.select(F.col("id").alias("_listed")).distinct())
    unique = drop_copies(delivered, S.DELIVERY_KEY)
    rows = delivery_rows(unique, "complete")
    for role in ("pickup", "dropoff"):
        rows = rows.join(listed.select(F.col("_listed").alias(f"_{role}")), F.col(f"{role}location") == F.col(f"_{role}"), "left")
    broken = {"incomplete": ~F.col("complete"), "inverted": F.col("complete") & inverted_time_condition(),
              "invalid": F.col("complete") & invalid_trip_condition(),
              "unlisted": F.col("complete") & (F.col("_pickup").isNull() | F.col("_dropoff").isNull())}
    faults = F.array_compact(F.array(*[F.when(broken[f], F.lit(f)) for f in FAULTS]))
    checked = rows.withColumn("faults", faults).drop("complete", "_pickup", "_dropoff")
    checked.withColumn("sound", F.size("faults") == 0).write.mode("overwrite").parquet(f"{out_root}/checked")
    stored = spark.read.parquet(f"{out_root}/checked")
    stored.filter("sound").drop("sound", "faults").write.mode("overwrite").parquet(f"{out_root}/accepted")
    stored.filter("not sound").drop("sound").write.mode("overwrite").parquet(f"{out_root}/faulty")
    counts = stored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.array_contains("faults", f)).alias(f) for f in FAULTS],
        F.count_if("sound").alias("accepted"))
    return delivered.groupBy("file_name").agg(F.count(F.lit(1)).alias("delivered")).join(counts, "file_name").select(
        "file_name", "delivered", (F.col("delivered") - F.col("_rows")).alias("redelivered"), *FAULTS, "accepted")
