"""Normalization of delivered trip rows into the trip and trip_time facts.

The plan, per run:

1. read each format with its declared schema and drop rows lacking a value
   in a column of their own format (before absent columns are filled);
2. per delivery file, the span ``max(kept row_in_file) + 1``: a partial
   aggregate, so only one row per file and task is shuffled;
3. file offsets = exclusive running sum of spans in file-name order,
   computed range by range (no single-task window over the files);
4. keep one row per (file_name, row_in_file) - re-deliveries are exact
   copies - and give it ``id = offset + row_in_file``;
5. project both facts from that one keyed frame, so a trip and its time row
   always share the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline import schema as S
from fareline.functions.joins import broadcast_checked, exclusive_running_sum
from fareline.functions.positions import once_per_key

#: Timestamps carried next to the trip columns in the keyed frame.
TIMESTAMP_COLUMNS = [("pickup_ts", "tpep_pickup_datetime"), ("dropoff_ts", "tpep_dropoff_datetime")]


def file_offsets(kept: DataFrame) -> DataFrame:
    """(file_name, offset): sum over earlier files of their largest kept row_in_file + 1.

    A file without kept rows has no span and so adds nothing.
    """
    spans = kept.groupBy("file_name").agg((F.max("row_in_file") + F.lit(1)).alias("span"))
    return exclusive_running_sum(spans, "file_name", "span", "offset").select("file_name", "offset")


def drop_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key`` where rows sharing a key are exact copies.

    Equal to ``dropDuplicates(key)`` for such data, but only rows near a repeated
    key are shuffled (see :mod:`fareline.functions.positions`).  They are planned as
    a hash aggregate with map-side combining: variable-width columns join the
    grouping key (they are equal within a key) and fixed-width columns take
    ``first``, whose buffer is fixed-width.  Columns a query does not use are
    still pruned from the aggregate.
    """
    return once_per_key(df, key, lambda rows: _first_copies(rows, key))


def _first_copies(df: DataFrame, key: list[str]) -> DataFrame:
    fixed = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
             T.DateType, T.TimestampType, T.TimestampNTZType)
    group = list(key) + [f.name for f in df.schema.fields if f.name not in key and not isinstance(f.dataType, fixed)]
    rest = [f.name for f in df.schema.fields if f.name not in group]
    out = df.groupBy(*group).agg(*[F.first(c).alias(c) for c in rest]) if rest else df.select(*group).distinct()
    return out.select(*df.columns)


def assign_trip_ids(kept: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Add a stable 64-bit ``id`` to kept, de-duplicated delivery rows.

    Ids are unique, increase with (file_name, row_in_file), and do not depend
    on how the input is split into partitions or files.  ``offsets`` may pass
    file offsets already computed for the same rows.
    """
    offsets = file_offsets(kept) if offsets is None else offsets
    # One row per delivery file: counted before it is broadcast.
    offsets = broadcast_checked(offsets)
    deduped = drop_copies(kept, S.DELIVERY_KEY)
    return deduped.join(offsets, "file_name").withColumn("id", (F.col("offset") + F.col("row_in_file")).cast("long")).drop(
        "offset"
    )


def trip_values(raw_prefix: str = "") -> list:
    """Trip columns (without id) computed from raw columns.

    Codes and passenger count are whole numbers; money and distance are
    rounded half-up to cents.
    """
    cols = []
    for name, raw, dtype in S.TRIP_COLUMNS:
        if raw is None:
            continue
        cols.append(F.col(raw_prefix + raw).cast(dtype).alias(name))
    return cols


def keyed_trips(kept: DataFrame, numbered: bool = True) -> DataFrame:
    """One row per kept delivery row: delivery key, trip columns and raw timestamps.

    Without ``numbered`` the ids are null, which spares jobs that never use them
    the pass over all deliveries that numbering takes.
    """
    with_ids = assign_trip_ids(kept) if numbered else drop_copies(kept, S.DELIVERY_KEY).withColumn(
        "id", F.lit(None).cast("long"))
    return with_ids.select(
        *S.DELIVERY_KEY,
        F.col("id"),
        *trip_values(),
        *[F.col(raw).alias(name) for name, raw in TIMESTAMP_COLUMNS],
    )


def trip_table(keyed: DataFrame) -> DataFrame:
    """The trip fact table (18 columns, key id)."""
    return keyed.select(*S.TRIP_COLUMN_NAMES)


def _time_text(timestamp) -> Column:
    """``HH:mm:ss`` from the timestamp's own text, which no session time zone can shift."""
    return F.substring(timestamp.cast("string"), 12, 8)


def _time_columns(id_col: str) -> list:
    pickup = F.col("pickup_ts")
    dropoff = F.col("dropoff_ts")
    weekday = F.weekday(F.to_date(pickup))
    return [
        F.col(id_col).cast("long").alias("tripid"),
        F.to_date(pickup).alias("pickupdate"),
        _time_text(pickup).alias("pickuptime"),
        F.to_date(dropoff).alias("dropoffdate"),
        _time_text(dropoff).alias("dropofftime"),
        weekday.cast("int").alias("dayofweek"),
        weekday.isin(5, 6).alias("isweekend"),
        pickup.alias("pickup_ts"),
        dropoff.alias("dropoff_ts"),
    ]


def build_trip_time(keyed: DataFrame, id_col: str = "id") -> DataFrame:
    """The trip_time table: dates, times of day, weekday (Monday 0) and weekend flag.

    Times of day are ``HH:mm:ss`` text with any fraction of a second cut off;
    timestamps are wall-clock and never shifted between zones.
    """
    return keyed.select(*_time_columns(id_col))


def timed_trips(keyed: DataFrame) -> DataFrame:
    """Trip columns next to their trip_time columns, from the one keyed frame.

    For freshly ingested tables this equals ``trip JOIN trip_time ON id =
    tripid`` without paying for the join: both facts come from the same rows.
    """
    return keyed.select(*S.TRIP_COLUMN_NAMES, *_time_columns("id"))


#: Columns of a delivered trip row as the incremental table stores it.
DELIVERY_ROW_COLUMNS = [*S.DELIVERY_KEY, *[n for n in S.TRIP_COLUMN_NAMES if n != "id"], "pickup_ts", "dropoff_ts"]


def delivery_rows(kept: DataFrame, *extra: str) -> DataFrame:
    """Kept raw rows as (delivery key, trip columns without id, raw timestamps, ``extra``); no de-duplication."""
    return kept.select(
        *S.DELIVERY_KEY,
        *trip_values(),
        *[F.col(raw).alias(name) for name, raw in TIMESTAMP_COLUMNS],
        *extra,
    )
