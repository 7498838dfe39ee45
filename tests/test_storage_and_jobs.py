"""Stored forms of the trip table, the whole jobs and the rule SQL."""

from __future__ import annotations

import os

import pytest
from fareline.sources import csv_io
from tests.helpers import normalized


def test_whole_number_form_rounds_half_even_and_truncates(spark):
    from decimal import Decimal

    rows = [(1, Decimal("2.50"), Decimal("0.30")), (2, Decimal("-0.50"), Decimal("-0.70")), (3, Decimal("2.51"), Decimal("1.00"))]
    df = spark.createDataFrame(rows, "id long, fareamount decimal(12,2), improvementsurcharge decimal(12,2)")
    got = [(r.fareamount, r.improvementsurcharge) for r in csv_io.whole_number_form(df).orderBy("id").collect()]
    assert got == [(Decimal("2.00"), Decimal("0.00")), (Decimal("0.00"), Decimal("0.00")), (Decimal("3.00"), Decimal("1.00"))]


def test_malformed_csv_fails_the_load(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("a,b\n1,2\nnot-a-number,3\n")
    with pytest.raises(Exception):
        csv_io.load_typed_csv(spark, path, "a long, b long", os.path.join(scratch, "out"))


def test_rule_mining_rerun_replaces_outputs(spark, sf0001, scratch):
    from fareline.plans import jobs

    first = normalized(jobs.trip_rule_mining(spark, sf0001, scratch, min_count=100).collect())
    second = normalized(jobs.trip_rule_mining(spark, sf0001, scratch, min_count=100).collect())
    assert first == second and first


def test_exported_csv_is_compressed(spark, scratch):
    csv_io.write_csv(spark.range(5), f"{scratch}/csv")
    assert all(name.endswith(".csv.gz") for name in os.listdir(f"{scratch}/csv") if name.startswith("part-"))
    assert spark.read.option("header", True).csv(f"{scratch}/csv").count() == 5
