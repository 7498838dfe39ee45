"""Dimension tables: the zone list and the rate, payment and vendor codes.

These tables are small and do not grow with the trips; every join against
them is broadcast after their size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import schema as S
from fareline.sources.trips import table_path

#: Text that the zone list uses for "no value".
ZONE_PLACEHOLDER = "N/A"


def _null_placeholder(name: str):
    col = F.col(name)
    return F.when(col == F.lit(ZONE_PLACEHOLDER), F.lit(None).cast("string")).otherwise(col)


def load_locations(zones: DataFrame) -> DataFrame:
    """Location dimension from the zone list: id, borough, zone.

    A borough or zone whose whole text is ``N/A`` becomes NULL; every other
    text is kept byte for byte, and no row is removed.
    """
    return zones.select(
        F.col("LocationID").cast("int").alias("id"),
        _null_placeholder("Borough").alias("borough"),
        _null_placeholder("Zone").alias("zone"),
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Zone list stored as Parquet."""
    return spark.read.parquet(path).select("LocationID", "Borough", "Zone")


def load_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Location dimension from the headed CSV file in which the zone list is published.

    Columns are found by name, in any order.  A borough or zone that is empty or ``N/A``
    becomes NULL; other text is kept as it is, line breaks included.  A missing column
    or an id that is no whole number is an error.
    """
    rows = spark.read.options(header=True, multiLine=True, quote='"', escape='"').csv(path)
    missing = {"LocationID", "Borough", "Zone"} - set(rows.columns)
    if missing:
        raise ValueError(f"the zone list lacks {', '.join(sorted(missing))}")
    number = F.when(F.col("LocationID").rlike(r"^[+-]?[0-9]+$"), F.col("LocationID"))
    wrong = F.raise_error(F.concat(F.lit("no whole number as zone id: "), F.coalesce("LocationID", F.lit("(empty)"))))
    filled = lambda name: F.when(F.col(name) != "", F.col(name)).alias(name)
    return load_locations(rows.select(F.coalesce(number, wrong.cast("string")).alias("LocationID"), filled("Borough"), filled("Zone")))


def code_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three code dimensions as (id int, description string) frames."""
    out = {}
    for dim, (source, desc_col) in S.CODE_TABLES.items():
        out[dim] = spark.read.parquet(table_path(root, source)).select(
            F.col("id").cast("int").alias("id"), F.col(desc_col).cast("string").alias("description")
        )
    return out


def code_dimensions(codes: dict[str, DataFrame]) -> DataFrame:
    """All code dimensions as one keyed lookup (dimension, id, description)."""
    frames = [df.select(F.lit(dim).alias("dimension"), "id", "description") for dim, df in codes.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
