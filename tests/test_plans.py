"""Plan checks: no Python in the query path, no whole-table window, pushed-down scans."""

from __future__ import annotations

import re

import pytest

from fareline.plans import catalog

QUERIES = [
    "fare_by_weekday",
    "top_zone_by_borough_day",
    "peak_hours",
    "top_routes",
    "monthly_trend",
    "cleaned_top_routes",
    "trip_baskets",
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_unpartitioned_window_over_trips(spark, sf0001, name):
    plan = executed_plan(getattr(catalog, name)(spark, sf0001))
    assert "Python" not in plan
    for line in plan.splitlines():
        if "windowspecdefinition(" in line and "Window [" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            # The only window without a partition runs over one row per id range.
            if not re.search(r"\], \[[^\]]+\]", line):
                assert "_range" in spec, line


def test_stored_star_scan_reads_only_needed_columns(spark, sf0001, scratch):
    from fareline.plans.star import read_star, write_star

    write_star(catalog.build_star(spark, sf0001), scratch)
    stored = read_star(spark, scratch)
    plan = executed_plan(stored.trip.filter("fareamount > 10").groupBy("vendor").count())
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
    assert scans
    for scan in scans:
        assert "tipamount" not in scan and "totalamount" not in scan
        assert "PushedFilters: [IsNotNull(fareamount), GreaterThan(fareamount" in scan


def test_dimensions_are_broadcast(spark, sf0001):
    plan = executed_plan(catalog.top_routes(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
