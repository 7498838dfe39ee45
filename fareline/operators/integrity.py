"""Key checks for the star tables.

Parquet tables enforce no keys, so each constraint becomes a query that
returns its violations; an empty result means the constraint holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline import schema as S
from fareline.functions.joins import broadcast_checked

PK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("key_value", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)

#: Parent tables at most this large are broadcast for the foreign-key check.
PARENT_BROADCAST_ROWS = 1_000_000


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    return (
        df.groupBy(F.col(key).alias("_key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("_key").isNull() | (F.col("n") > 1))
        .select(F.lit(table_name).alias("table_name"), F.col("_key").cast("long").alias("key_value"), "n")
    )


def check_primary_keys(tables: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """Primary-key violations across ``tables`` (name -> frame), keys by table name."""
    keys = keys or S.PRIMARY_KEYS
    out = None
    for name, key in keys.items():
        part = key_violations(tables[name], name, key)
        out = part if out is None else out.unionByName(part)
    return out


def dangling_references(child: DataFrame, child_table: str, column: str, row_id: str,
                        parent: DataFrame, parent_key: str, small_parent: bool) -> DataFrame:
    """Child rows whose non-null ``column`` is absent from ``parent``'s key."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    if small_parent:
        keys = broadcast_checked(keys, PARENT_BROADCAST_ROWS)
    refs = child.select(F.col(row_id).cast("long").alias("row_id"), F.col(column).cast("long").alias("value")).filter(
        F.col("value").isNotNull()
    )
    return refs.join(keys, F.col("value") == F.col("_parent_key"), "left_anti").select(
        F.lit(f"{child_table}.{column}").alias("reference"), "row_id", "value"
    )


def check_foreign_keys(tables: dict[str, DataFrame], fks=None) -> DataFrame:
    """References that do not resolve: (reference, row_id, value); a NULL reference passes."""
    fks = fks or S.FOREIGN_KEYS
    out = None
    for child_table, column, parent_table, parent_key in fks:
        row_id = "tripid" if child_table == "trip_time" else "id"
        small = parent_table != "trip"
        part = dangling_references(
            tables[child_table], child_table, column, row_id, tables[parent_table], parent_key, small
        )
        out = part if out is None else out.unionByName(part)
    return out


def star_tables(star) -> dict[str, DataFrame]:
    """The six star tables of a star by name."""
    return {
        "trip": star.trip,
        "trip_time": star.trip_time,
        "location": star.location,
        "ratecode": star.ratecode,
        "payment": star.payment,
        "vendor": star.vendor,
    }
