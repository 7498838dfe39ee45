"""Reference SQL (DuckDB dialect) for the raw delivery readers.

Statements run over the delivered tables registered as views under their own
names.
"""

from __future__ import annotations

from fareline.operators.star_sql import _PAYMENT_CASE

#: Both formats as one raw table in the current schema, repeats included.
READ_TRIP_FILES_SQL = f"""
SELECT file_name, row_in_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
FROM taxi_trips
UNION ALL
SELECT file_name, row_in_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE), store_and_fwd_flag,
       PULocationID, DOLocationID, CAST({_PAYMENT_CASE} AS BIGINT), fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, CAST(NULL AS DOUBLE), airport_fee
FROM taxi_trips_legacy"""


def _missing(columns: list[str]) -> str:
    arms = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c.lower()}' END" for c in columns)
    return f"list_sort(list_distinct(list_filter([{arms}], lambda x: x IS NOT NULL)))"


_CURRENT = [
    "file_name", "row_in_file", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee",
]
_LEGACY = [c for c in _CURRENT if c not in ("congestion_surcharge", "Airport_fee")] + ["airport_fee"]

#: Delivered rows with a missing value, once per (file_name, row_in_file).
QUARANTINE_INCOMPLETE_ROWS_SQL = f"""
SELECT DISTINCT file_name, row_in_file, missing_columns FROM (
    SELECT file_name, row_in_file, {_missing(_CURRENT)} AS missing_columns FROM taxi_trips
    UNION ALL
    SELECT file_name, row_in_file, {_missing(_LEGACY)} FROM taxi_trips_legacy
) WHERE len(missing_columns) > 0"""

#: Legacy payment label variants, their code and delivered rows.
CONSOLIDATE_PAYMENT_LABELS_SQL = f"""
SELECT payment_type AS label, CAST({_PAYMENT_CASE} AS INTEGER) AS paymenttype, CAST(count(*) AS BIGINT) AS trips
FROM (SELECT DISTINCT file_name, row_in_file, payment_type FROM taxi_trips_legacy)
GROUP BY payment_type"""
