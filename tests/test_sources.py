"""Raw delivery readers: reference SQL, schema drift and strict loading."""

from __future__ import annotations

import pytest

from fareline import schema as S
from fareline.plans import catalog
from fareline.sources import trips as R
from fareline.sources import trips_sql as Q
from tests.helpers import assert_same_rows

CASES = [
    ("read_trip_files", Q.READ_TRIP_FILES_SQL),
    ("quarantine_incomplete_rows", Q.QUARANTINE_INCOMPLETE_ROWS_SQL),
    ("consolidate_payment_labels", Q.CONSOLIDATE_PAYMENT_LABELS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, odd), odd, sql)


def test_schema_drift_statuses(spark, sf0001):
    rows = {(r.source_table, r.column_name): (r.status, r.source_type)
            for r in catalog.schema_drift_report(spark, sf0001).collect()}
    assert rows[("taxi_trips", "Airport_fee")] == ("present", "double")
    assert rows[("taxi_trips_legacy", "Airport_fee")] == ("case", "double")
    assert rows[("taxi_trips_legacy", "passenger_count")] == ("retyped", "bigint")
    assert rows[("taxi_trips_legacy", "payment_type")] == ("retyped", "string")
    assert rows[("taxi_trips_legacy", "congestion_surcharge")] == ("missing", None)
    assert len(rows) == 2 * 19


def test_strict_drift_check_fails_on_missing_column(spark, sf0001):
    legacy = R.table_path(sf0001, S.LEGACY_FORMAT)
    with pytest.raises(ValueError):
        R.schema_drift_report(spark, {S.LEGACY_FORMAT: legacy}, strict=True)


def test_payment_labels_trim_and_ignore_case(spark):
    labels = [" Crd", "credit card", "CASH ", "no charge", "Dispute", "unk", "VOIDED", "?", None]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r[0] for r in df.select(R.payment_label_code(df.label)).collect()]
    assert got == [1, 1, 2, 3, 4, 5, 6, 5, None]
