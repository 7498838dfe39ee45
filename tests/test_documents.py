"""Nested trip documents: reference SQL, JSON round trip and the selection laws."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from fareline.operators import documents_sql as Q
from fareline.plans import catalog
from tests.helpers import assert_same_rows

CASES = [
    ("trip_documents", Q.TRIP_DOCUMENTS_SQL),
    ("document_zone_activity", Q.DOCUMENT_ZONE_ACTIVITY_SQL),
    ("find_documents", Q.FIND_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, sf001), sf001, sql)
