"""Plain monthly trip files, each with its own schema.

Such files carry neither their name nor row numbers; both come from Spark's file
metadata.  Files are read one group of equal schemas at a time, so a column may
be missing, spelled in another case or of another type from file to file.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline import schema as S
from fareline.sources.trips import complete, conform, payment_label_code


def read_monthly_files(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Complete rows of all Parquet files in ``folder``, in the target raw schema.

    ``file_name`` is the file's own name and ``row_in_file`` the row's 0-based
    place in it.  A row is complete if it has a value in every column of its own
    file.  A column that a file lacks is null, or an error if ``strict``.
    """
    # Only names and footers are read here; there is one file for each month and vendor.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder).select("path").collect()
    groups: dict[str, list[str]] = {}
    for (path,) in sorted(files):
        groups.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    parts = []
    for text, paths in groups.items():
        schema = T.StructType.fromJson(json.loads(text))
        lacking = {f.name.lower() for f in S.RAW_TRIP_SCHEMA} - set(S.DELIVERY_KEY) - {f.name.lower() for f in schema}
        if strict and lacking:
            raise ValueError(f"{paths[0]} lacks the columns {sorted(lacking)}")
        rows = spark.read.schema(schema).parquet(*paths)
        labels = any(f.name.lower() == "payment_type" and isinstance(f.dataType, T.StringType) for f in schema)
        rows = rows.filter(complete(rows)).select(
            "*", F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.row_index").alias("row_in_file"))
        parts.append(conform(rows, S.RAW_TRIP_SCHEMA, {"payment_type": payment_label_code} if labels else None))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], S.RAW_TRIP_SCHEMA)
