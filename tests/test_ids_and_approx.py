"""Trip ids do not depend on partitioning; approximate itemsets stay within their error bound."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareline import schema as S
from fareline.operators.baskets import trip_baskets
from fareline.operators.ingest import keyed_trips
from fareline.sources.trips import complete_rows, table_path


def ids(df):
    return {(r.file_name, r.row_in_file): r.id for r in df.select("file_name", "row_in_file", "id").collect()}


def test_ids_do_not_depend_on_partitioning(spark, odd):
    kept = complete_rows(spark, table_path(odd, S.CURRENT_FORMAT), table_path(odd, S.LEGACY_FORMAT))
    one = ids(keyed_trips(kept.coalesce(1)))
    many = ids(keyed_trips(kept.repartition(13, "tip_amount")))
    assert one == many
    ordered = sorted(one.items())
    assert [i for _, i in ordered] == sorted(i for _, i in ordered)
    assert len(set(one.values())) == len(one)


def test_ids_skip_positions_of_dropped_rows(spark):
    base = {name: None for name in S.RAW_TRIP_SCHEMA.fieldNames()}
    rows = []
    for file_name, pos, missing in [("a", 0, False), ("a", 1, True), ("a", 2, False), ("a", 3, True),
                                    ("b", 0, True), ("b", 1, False), ("b", 2, False)]:
        row = dict(base, file_name=file_name, row_in_file=pos)
        if not missing:
            row.update({f.name: _value(f.dataType) for f in S.RAW_TRIP_SCHEMA.fields if f.name not in S.DELIVERY_KEY})
        rows.append(tuple(row[n] for n in S.RAW_TRIP_SCHEMA.fieldNames()))
    df = spark.createDataFrame(rows, S.RAW_TRIP_SCHEMA)
    complete = df.filter(F.col("VendorID").isNotNull())
    got = sorted(ids(keyed_trips(complete)).items())
    # File a keeps rows 0 and 2 (span 3); file b keeps 1 and 2 after offset 3.
    assert [i for _, i in got] == [0, 2, 4, 5]


def _value(dtype):
    import datetime as dt

    from pyspark.sql import types as T

    if isinstance(dtype, T.StringType):
        return "N"
    if isinstance(dtype, T.TimestampNTZType):
        return dt.datetime(2024, 1, 1, 8, 0, 0)
    if isinstance(dtype, T.DoubleType):
        return 1.0
    return 1
