"""Basket, dependency and document queries on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from fareline.operators import baskets_sql, dependencies_sql, documents_sql
from fareline.plans import catalog
from tests.helpers import assert_same_rows

CASES = [
    ("bin_trips", baskets_sql.BIN_TRIPS_SQL),
    ("trip_baskets", baskets_sql.TRIP_BASKETS_SQL),
    ("frequent_items", baskets_sql.FREQUENT_ITEMS_SQL),
    ("partition_counts", dependencies_sql.PARTITION_COUNTS_SQL),
    ("check_dependency", dependencies_sql.CHECK_DEPENDENCY_SQL),
    ("document_zone_activity", documents_sql.DOCUMENT_ZONE_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, odd), odd, sql)
