"""Readers for the delivered trip files, in the current and the legacy format.

Each format is read with its own declared schema (no inference), then
conformed to the target raw schema by column name, ignoring case.  Formats are
combined with ``unionByName`` so that a column's position never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline import schema as S
from fareline.functions.columns import all_of, any_of, is_missing


def table_path(root: str, name: str) -> str:
    """Path of a stored table ``name`` under folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_current_format(spark: SparkSession, path: str) -> DataFrame:
    """Current-format delivery rows under their declared schema."""
    return spark.read.schema(S.RAW_TRIP_SCHEMA).parquet(path)


def read_legacy_format(spark: SparkSession, path: str) -> DataFrame:
    """Legacy-format delivery rows under their declared schema."""
    return spark.read.schema(S.LEGACY_TRIP_SCHEMA).parquet(path)


def payment_label_code(label: Column) -> Column:
    """Payment code of a legacy free-text label; NULL stays NULL, unknown text is 5."""
    norm = F.upper(F.trim(label))
    expr = None
    for text, code in S.PAYMENT_LABEL_CODES.items():
        cond = norm == F.lit(text)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    expr = expr.otherwise(F.lit(S.UNRECOGNIZED_PAYMENT_CODE))
    return F.when(label.isNull(), F.lit(None)).otherwise(expr).cast("long")


def _source_column(df: DataFrame, name: str) -> str | None:
    lower = name.lower()
    for c in df.columns:
        if c.lower() == lower:
            return c
    return None


def conform(df: DataFrame, target: T.StructType, converters: dict | None = None) -> DataFrame:
    """Select ``target``'s columns from ``df`` by name ignoring case.

    Each column is cast to its target type (or passed through a converter
    given for it); a column the source lacks becomes a typed NULL.
    """
    converters = {k.lower(): v for k, v in (converters or {}).items()}
    cols = []
    for field in target.fields:
        src = _source_column(df, field.name)
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name.lower() in converters:
            cols.append(converters[field.name.lower()](F.col(src)).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(cols)


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy rows in the current raw schema: labels become codes, whole numbers become doubles."""
    return conform(legacy, S.RAW_TRIP_SCHEMA, {"payment_type": payment_label_code})


def incomplete(df: DataFrame) -> Column:
    """True for a row with a missing value in any column of its own format."""
    return any_of(is_missing(f.name, f.dataType) for f in df.schema.fields)


def complete(df: DataFrame) -> Column:
    """True for a row with a value in every column of its own format.

    Written as a conjunction of ``IS NOT NULL`` tests so that the optimizer
    can push each of them into the Parquet scan.
    """
    conds = []
    for f in df.schema.fields:
        conds.append(F.col(f.name).isNotNull())
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            conds.append(~F.isnan(F.col(f.name)))
    return all_of(conds)


def read_trip_files(spark: SparkSession, current_path: str, legacy_path: str) -> DataFrame:
    """Both delivery formats as one raw table in the current format's schema.

    Every delivered row is returned, repeats included.
    """
    current = conform(read_current_format(spark, current_path), S.RAW_TRIP_SCHEMA)
    legacy = conform_legacy(read_legacy_format(spark, legacy_path))
    return current.unionByName(legacy)


def with_completeness(spark: SparkSession, current_path: str, legacy_path: str) -> DataFrame:
    """All delivered rows in the target schema, with ``complete``: a value in every column of their own format."""
    target = T.StructType([*S.RAW_TRIP_SCHEMA.fields, T.StructField("complete", T.BooleanType())])
    current, legacy = read_current_format(spark, current_path), read_legacy_format(spark, legacy_path)
    current = conform(current.withColumn("complete", complete(current)), target)
    legacy = conform(legacy.withColumn("complete", complete(legacy)), target, {"payment_type": payment_label_code})
    return current.unionByName(legacy)


def complete_rows(spark: SparkSession, current_path: str, legacy_path: str) -> DataFrame:
    """Raw rows with a value in every column of their own format, in the target schema.

    Rows are checked before absent columns are filled, so a format that lacks
    a column (the legacy congestion surcharge) keeps its rows.
    """
    current = read_current_format(spark, current_path)
    legacy = read_legacy_format(spark, legacy_path)
    current = conform(current.filter(complete(current)), S.RAW_TRIP_SCHEMA)
    legacy = conform_legacy(legacy.filter(complete(legacy)))
    return current.unionByName(legacy)


def missing_columns(df: DataFrame) -> DataFrame:
    """Rows lacking a value, with the sorted lower-case names of their empty columns."""
    names = sorted({f.name.lower(): f for f in df.schema.fields}.items())
    flags = [F.when(is_missing(f.name, f.dataType), F.lit(lower)) for lower, f in names]
    return df.filter(incomplete(df)).select(
        *S.DELIVERY_KEY, F.array_sort(F.array_distinct(F.array_compact(F.array(*flags)))).alias("missing_columns")
    )


def quarantine_incomplete_rows(spark: SparkSession, current_path: str, legacy_path: str) -> DataFrame:
    """Delivered rows set aside for a missing value, one per (file_name, row_in_file)."""
    current = missing_columns(read_current_format(spark, current_path))
    legacy = missing_columns(read_legacy_format(spark, legacy_path))
    return current.unionByName(legacy).dropDuplicates(S.DELIVERY_KEY)


def consolidate_payment_labels(spark: SparkSession, legacy_path: str) -> DataFrame:
    """Each distinct legacy payment label with its code and the delivered rows carrying it."""
    legacy = read_legacy_format(spark, legacy_path).select(*S.DELIVERY_KEY, "payment_type")
    delivered = legacy.dropDuplicates(S.DELIVERY_KEY)
    return delivered.groupBy(F.col("payment_type").alias("label")).agg(F.count(F.lit(1)).alias("trips")).select(
        "label", payment_label_code(F.col("label")).cast("int").alias("paymenttype"), "trips"
    )


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def schema_drift(source_table: str, source: T.StructType, target: T.StructType) -> list[tuple]:
    """Compare one source schema with the target raw schema, column by column."""
    rows = []
    by_lower = {f.name.lower(): f for f in source.fields}
    exact = {f.name: f for f in source.fields}
    for field in target.fields:
        if field.name in S.DELIVERY_KEY:
            continue
        found = exact.get(field.name) or by_lower.get(field.name.lower())
        if found is None:
            rows.append((source_table, field.name, "missing", None))
            continue
        if found.dataType != field.dataType:
            status = "retyped"
        elif found.name != field.name:
            status = "case"
        else:
            status = "present"
        rows.append((source_table, field.name, status, _type_name(found.dataType)))
    return rows


DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("source_type", T.StringType()),
    ]
)


def schema_drift_report(spark: SparkSession, sources: dict[str, str], strict: bool = False) -> DataFrame:
    """Check each delivered format (name -> path) against the target raw schema.

    Only file footers are read.  With ``strict`` a missing column raises.
    """
    rows = []
    for name, path in sources.items():
        found = spark.read.parquet(path).schema
        report = schema_drift(name, found, S.RAW_TRIP_SCHEMA)
        if strict:
            missing = [r[1] for r in report if r[2] == "missing"]
            if missing:
                raise ValueError(f"{name} lacks columns {missing}")
        rows.extend(report)
    return spark.createDataFrame(rows, DRIFT_SCHEMA)
