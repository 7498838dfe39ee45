"""End-to-end jobs that store their outputs: the star analytics suite and trip rule mining.

Both read the delivered tables under ``root`` and write under ``out_root``;
every output is replaced on rerun, never appended to.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline import schema as S
from fareline.operators import analytics as A
from fareline.functions.columns import bin_column
from fareline.operators import baskets as B
from fareline.operators import cleaning as Cl
from fareline.operators import itemsets as M
from fareline.operators.ingest import build_trip_time, keyed_trips, trip_table
from fareline.operators import rules as Ru
from fareline.plans.star import build_star, write_star
from fareline.session import materialize
from fareline.sources.monthly import read_monthly_files

#: The ten analytical questions the suite answers, by output name.
SUITE_QUERIES = {
    "fare_by_weekday": A.fare_by_weekday,
    "tip_by_borough": A.tip_by_borough,
    "trips_by_payment": A.trips_by_payment,
    "trips_by_daytype": A.trips_by_daytype,
    "top_zone_by_borough_day": A.top_zone_by_borough_day,
    "averages_by_payment_rate": A.averages_by_payment_rate,
    "peak_hours": A.peak_hours,
    "top_routes": A.top_routes,
    "monthly_trend": A.monthly_trend,
    "congestion_impact": A.congestion_impact,
}

SUITE_SCHEMA = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def star_analytics_suite(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Build, clean and store the star schema, then answer and store all ten questions.

    Layout under ``out_root``: ``cleaning/`` (each rule's output), ``star/``
    (the cleaned, cascaded tables) and ``answers/<query>/``.  Returns one row
    per stored answer with its row count and folder.

    Both facts are kept in one frame while they are cleaned, so that neither the cascade
    nor any question has to join them.
    """
    base = out_root.rstrip("/")
    ingested = build_star(spark, root, stored=True)
    _, audit = Cl.clean_with_audit(ingested, f"{base}/cleaning")
    audit.write.mode("overwrite").parquet(f"{base}/cleaning/audit")
    cleaned = Cl.cascade_deletes(Cl.clean_star(ingested))
    write_star(cleaned, f"{base}/star")
    rows = []
    for name, query in SUITE_QUERIES.items():
        path = f"{base}/answers/{name}"
        query(cleaned).write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, SUITE_SCHEMA)


def load_monthly_files(spark: SparkSession, folder: str, out_root: str, strict: bool = False) -> DataFrame:
    """Load a folder of plain monthly trip files and store ``trip`` and ``trip_time`` under ``out_root``.

    Returns every loaded row with its file, position, id, trip values and raw timestamps.
    """
    keyed = materialize(keyed_trips(read_monthly_files(spark, folder, strict)), "monthly-trips")
    trip_table(keyed).write.mode("overwrite").parquet(f"{out_root}/trip")
    build_trip_time(keyed).write.mode("overwrite").parquet(f"{out_root}/trip_time")
    return keyed


def trip_rule_mining(spark: SparkSession, root: str, out_root: str, min_count: int = S.DEFAULT_MIN_COUNT,
                     thresholds: dict | None = None) -> DataFrame:
    """Delivered trips to binned baskets, frequent itemsets and rule text per size.

    Stores ``binned/``, ``items/``, ``itemsets/k=<k>/`` and ``rules/k=<k>/``
    (text, one line per rule) under ``out_root``; returns (k, line).
    """
    base = out_root.rstrip("/")
    binned = B.bin_trips(build_star(spark, root).trip)
    binned.write.mode("overwrite").parquet(f"{base}/binned")
    binned = spark.read.parquet(f"{base}/binned")
    baskets = B.to_baskets(binned, "id", S.BASKET_COLUMNS)
    B.basket_items(baskets).write.mode("overwrite").parquet(f"{base}/items")
    n = baskets.count()
    itemsets = M.frequent_itemsets(B.counted_baskets(binned), min_count, out_root=f"{base}/itemsets")
    itemsets = itemsets.filter(F.col("k") <= Ru.rule_bounds(n, thresholds)[1])
    scored = Ru.score_rules(Ru.rule_splits(itemsets), itemsets, n, keep_counts=True)
    lines = Ru.format_rules(Ru.association_rules(scored, n, thresholds))
    Ru.write_rule_text(lines, f"{base}/rules")
    return Ru.read_rule_text(spark, f"{base}/rules")


def _hour_band(hour_col):
    return (
        F.when(hour_col < 6, F.lit("night"))
        .when(hour_col < 10, F.lit("morning"))
        .when(hour_col < 16, F.lit("midday"))
        .when(hour_col < 20, F.lit("evening"))
        .otherwise(F.lit("late"))
    )


def zone_payment_baskets(star) -> DataFrame:
    """Baskets of named factors per trip: zones, payment, distance band, time of day, day type."""
    loc = star.dimension("location")
    pick = loc.select(F.col("id").alias("_pl"), F.col("zone").alias("_pz"))
    drop = loc.select(F.col("id").alias("_dl"), F.col("zone").alias("_dz"))
    pay = star.dimension("payment").select(F.col("id").alias("_pid"), F.col("description").alias("_pay"))
    trips = (
        star.timed()
        .select("id", "pickuplocation", "dropofflocation", "paymenttype", "tripdistance", "pickup_ts", "isweekend")
        .join(pick, F.col("pickuplocation") == F.col("_pl"), "left")
        .join(drop, F.col("dropofflocation") == F.col("_dl"), "left")
        .join(pay, F.col("paymenttype") == F.col("_pid"), "left")
    )
    factors = trips.select(
        "id",
        F.col("_pz").alias("pickupzone"),
        F.col("_dz").alias("dropoffzone"),
        F.col("_pay").alias("payment"),
        bin_column(F.col("tripdistance"), S.DISTANCE_BINS).alias("distance"),
        _hour_band(F.hour("pickup_ts")).alias("timeofday"),
        F.when(F.col("isweekend"), "weekend").otherwise("weekday").alias("daytype"),
    )
    return B.to_baskets(factors, "id")


def zone_payment_patterns(star, min_support: float = 0.03, min_confidence: float = 0.6,
                          max_size: int = 4) -> DataFrame:
    """Association rules (sizes 2..``max_size``) among zones, payment, distance and time factors."""
    from fractions import Fraction

    baskets = materialize(zone_payment_baskets(star).select("items"), "zone-payment-baskets")
    n = baskets.count()
    min_count = max(1, math.ceil(min_support * n - 1e-9))
    itemsets = M.frequent_itemsets(baskets, min_count, max_size=max_size)
    scored = Ru.score_rules(Ru.rule_splits(itemsets), itemsets, n, keep_counts=True)
    thresholds = {k: (Fraction(str(min_support)), Fraction(str(min_confidence))) for k in range(2, max_size + 1)}
    return Ru.association_rules(scored, n, thresholds)


