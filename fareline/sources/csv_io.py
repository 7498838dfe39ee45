"""Headed CSV export of the star tables and typed, fail-fast loading back.

The export reproduces the legacy whole-number form: money and distance
rounded to whole numbers (ties to even), passenger count, improvement
surcharge and the five codes truncated toward zero.  Loading binds columns
by position to a declared schema and fails the whole load on any malformed
line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline import schema as S


def truncate_toward_zero(col):
    return F.when(col < 0, F.ceil(col)).otherwise(F.floor(col))


def whole_number_form(trip: DataFrame) -> DataFrame:
    """Trip rows in the legacy whole-number form, column types unchanged."""
    cols = []
    for name in trip.columns:
        dtype = trip.schema[name].dataType
        col = F.col(name)
        if name in S.ROUNDED_ON_EXPORT:
            col = F.bround(col, 0)
        elif name in S.TRUNCATED_ON_EXPORT:
            col = truncate_toward_zero(col)
        cols.append(col.cast(dtype).alias(name))
    return trip.select(cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder, compressed and with spaces kept; ``overwrite`` replaces earlier output instead of appending."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def export_star_csv(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write one headed CSV folder per table under ``root``; the trip table in whole-number form.

    Every folder is replaced on rerun.  Returns the folder of each table.
    """
    paths = {}
    for name, df in tables.items():
        out = whole_number_form(df) if name == "trip" else df
        paths[name] = f"{root.rstrip('/')}/{name}"
        write_csv(out, paths[name])
    return paths


def load_typed_csv(spark: SparkSession, path: str, schema: T.StructType, out_path: str | None = None) -> DataFrame:
    """Load a headed CSV folder into ``schema`` by position, failing on any malformed line.

    With ``out_path`` the rows are parsed in full and stored as Parquet, so a
    malformed line anywhere fails the load before anything is returned.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if out_path is None:
        return df
    df.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
