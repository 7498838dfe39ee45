"""Cleaning rules for the star tables, with an audit of what each removed.

A rule deletes the rows where its condition is true; a row where the
condition is NULL stays, as with SQL ``DELETE ... WHERE``.  Rules return new
frames; nothing is changed in place.

On a star whose facts come from one keyed frame, fact rules become keep
conditions on that frame, so cleaning, cascading and querying stay one scan
with no join between the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline import schema as S
from fareline.functions.columns import any_of, keep_unless
from fareline.functions.joins import broadcast_checked

#: The cleaning rules in the order they run: (rule, table).
RULES = [
    ("null_locations", "location"),
    ("duplicate_zones", "location"),
    ("inverted_times", "trip_time"),
    ("invalid_trips", "trip"),
]

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("deleted", T.LongType()),
    ]
)


# --- location rules -------------------------------------------------------------


def drop_null_locations(location: DataFrame) -> DataFrame:
    """Zones with both a borough and a zone name (empty text counts as a value)."""
    return location.filter(F.col("borough").isNotNull() & F.col("zone").isNotNull())


def drop_duplicate_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Remove every row whose key tuple occurs more than once; a key with a NULL never matches.

    All copies go, not all but one.  Keys compare as exact text.
    """
    complete = df
    for k in keys:
        complete = complete.filter(F.col(k).isNotNull())
    repeated = complete.groupBy(*keys).count().filter(F.col("count") > 1).drop("count")
    return df.join(repeated, keys, "left_anti").select(*df.columns)


def drop_duplicate_zones(location: DataFrame) -> DataFrame:
    """Remove every zone row whose (borough, zone) pair occurs under more than one id."""
    return drop_duplicate_groups(location, ["borough", "zone"])


# --- fact rules -------------------------------------------------------------------


def inverted_time_condition() -> Column:
    """Dropoff strictly before pickup."""
    return F.col("dropoff_ts") < F.col("pickup_ts")


def invalid_trip_condition() -> Column:
    """Fewer than one passenger, negative distance or negative fare."""
    return any_of([F.col("passengercount") < 1, F.col("tripdistance") < 0, F.col("fareamount") < 0])


def drop_inverted_times(trip_time: DataFrame) -> DataFrame:
    """trip_time rows unless dropoff precedes pickup; equal or NULL timestamps stay."""
    return trip_time.filter(keep_unless(inverted_time_condition()))


def drop_invalid_trips(trip: DataFrame) -> DataFrame:
    """Trips unless passengers < 1, distance < 0 or fare < 0; zero distance and fare stay."""
    return trip.filter(keep_unless(invalid_trip_condition()))


def outlier_condition(max_distance: float = 100) -> Column:
    """Keep condition of :func:`drop_outliers`: positive fare and distance at most ``max_distance``."""
    return (F.col("fareamount") > 0) & (F.col("tripdistance") <= F.lit(max_distance))


def drop_outliers(trip: DataFrame, max_distance: float = 100) -> DataFrame:
    """Trips with a positive fare and a distance of at most ``max_distance`` miles.

    A NULL in either column drops the row.
    """
    return trip.filter(outlier_condition(max_distance))


def drop_double_metered(keyed: DataFrame) -> DataFrame:
    """Of trips that are equal in every trip column and both timestamps, only the one with the lowest id.

    NULL equals NULL.  Rides are grouped with map-side combining, so a ride that
    occurs very often is no burden.
    """
    ride = [c for c in [*S.TRIP_COLUMN_NAMES, "pickup_ts", "dropoff_ts"] if c != "id"]
    return keyed.groupBy(*ride).agg(F.min("id").alias("id"))


# --- star-level application -----------------------------------------------------------


def _and(a: Column | None, b: Column) -> Column:
    return b if a is None else (a & b)


def apply_rule(star, rule: str):
    """The star after one cleaning rule."""
    if rule == "null_locations":
        return star.replace(location=drop_null_locations(star.location))
    if rule == "duplicate_zones":
        return star.replace(location=drop_duplicate_zones(star.location))
    if rule == "inverted_times":
        if star.aligned:
            return star.replace(time_ok=_and(star.time_ok, keep_unless(inverted_time_condition())))
        return star.replace(trip_time=drop_inverted_times(star.trip_time))
    if rule == "invalid_trips":
        if star.aligned:
            return star.replace(trip_ok=_and(star.trip_ok, keep_unless(invalid_trip_condition())))
        return star.replace(trip=drop_invalid_trips(star.trip))
    raise ValueError(f"unknown rule {rule}")


def clean_star(star):
    """The star after all four rules, in order, without counting."""
    for rule, _ in RULES:
        star = apply_rule(star, rule)
    return star


#: Conditions of the rules on facts, whose deletions are counted while the rows are written.
FACT_CONDITIONS = {"inverted_times": inverted_time_condition, "invalid_trips": invalid_trip_condition}


def _store_cleaned(before: DataFrame, rule: str, path: str) -> int:
    """Write what ``rule`` keeps of a fact table and return how many rows it deleted, in one pass."""
    seen, condition = Observation(), F.coalesce(FACT_CONDITIONS[rule](), F.lit(False))
    before.observe(seen, F.count_if(condition).alias("deleted")).where(~condition).write.mode("overwrite").parquet(path)
    return seen.get["deleted"]


def clean_with_audit(star, out_root: str | None = None):
    """Apply the four rules in order; return the cleaned star and the audit.

    The audit has one row per rule (rule, table_name, deleted) and a ``total``
    row.  With ``out_root`` each cleaned table is written right after its rule
    (to ``<out_root>/<table>_after_<rule>``) and read back, so a failing rule
    leaves nothing written after it.
    """
    spark = star.location.sparkSession
    rows = []
    for rule, table in RULES:
        before = getattr(star, table)
        star = apply_rule(star, rule)
        after = getattr(star, table)
        # One folder per rule: a table is never overwritten while it is read.
        path = None if out_root is None else f"{out_root.rstrip('/')}/{table}_after_{rule}"
        if path is None:
            deleted = before.count() - after.count()
        elif rule in FACT_CONDITIONS:
            deleted = _store_cleaned(before, rule, path)
            if star.aligned:
                star = star.replace(keyed=None, trip=star.trip, trip_time=star.trip_time, trip_ok=None, time_ok=None)
            star = star.replace(**{table: spark.read.parquet(path)})
        else:
            after.write.mode("overwrite").parquet(path)
            star = star.replace(location=spark.read.parquet(path))
            deleted = before.count() - star.location.count()
        rows.append((rule, table, deleted))
    rows.append(("total", None, sum(r[2] for r in rows)))
    return star, spark.createDataFrame(rows, AUDIT_SCHEMA)


def cascade_deletes(star):
    """Remove trips that use a location missing from ``star.location``, and their time rows.

    A NULL location reference passes.  Afterwards every location reference of
    a trip resolves and every time row belongs to a remaining trip.
    """
    ids = star.location.select(F.col("id").alias("_lid")).filter(F.col("_lid").isNotNull()).distinct()
    ids = broadcast_checked(ids)

    def resolved(df: DataFrame) -> DataFrame:
        out = df
        for role in ("pickuplocation", "dropofflocation"):
            flag = f"_{role}_ok"
            hit = ids.select(F.col("_lid").alias(f"_{role}_id"), F.lit(True).alias(flag))
            out = out.join(hit, F.col(role) == F.col(f"_{role}_id"), "left").drop(f"_{role}_id")
        return out

    if star.aligned:
        keyed = resolved(star.keyed)
        ok = (F.col("pickuplocation").isNull() | F.col("_pickuplocation_ok").isNotNull()) & (
            F.col("dropofflocation").isNull() | F.col("_dropofflocation_ok").isNotNull()
        )
        trip_ok = _and(star.trip_ok, ok)
        # A time row goes with its trip, whichever rule removed that.
        time_ok = _and(star.time_ok, trip_ok)
        return star.replace(keyed=keyed, trip_ok=trip_ok, time_ok=time_ok)
    trip = resolved(star.trip)
    trip = trip.filter(
        (F.col("pickuplocation").isNull() | F.col("_pickuplocation_ok").isNotNull())
        & (F.col("dropofflocation").isNull() | F.col("_dropofflocation_ok").isNotNull())
    ).drop("_pickuplocation_ok", "_dropofflocation_ok")
    trip_time = star.trip_time.join(trip.select(F.col("id").alias("tripid")), "tripid", "left_semi")
    return star.replace(trip=trip, trip_time=trip_time)
