"""Whole jobs: the stored analytics suite and the zone/payment rule mining."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fareline.operators import analytics as A
from fareline.operators import cleaning
from fareline.plans import catalog, jobs
from tests.helpers import normalized


def test_suite_stores_the_answers_of_the_cleaned_star(spark, sf0001, scratch):
    summary = {r.query: r for r in jobs.star_analytics_suite(spark, sf0001, scratch).collect()}
    assert set(summary) == set(jobs.SUITE_QUERIES)
    cleaned = cleaning.cascade_deletes(cleaning.clean_star(catalog.build_star(spark, sf0001)))
    for name in ("monthly_trend", "top_routes", "peak_hours"):
        stored = spark.read.parquet(os.path.join(scratch, "answers", name))
        direct = getattr(A, name)(cleaned)
        assert normalized(stored.collect()) == normalized(direct.collect())
        assert summary[name].rows == direct.count()


def test_zone_payment_rules_meet_thresholds_and_counts(spark, sf0001):
    star = catalog.build_star(spark, sf0001)
    rules = jobs.zone_payment_patterns(star, min_support=0.05, min_confidence=0.5).collect()
    assert rules
    baskets = jobs.zone_payment_baskets(star).cache()
    n = baskets.count()
    for rule in rules[:5]:
        items = rule.antecedent + rule.consequent
        both = baskets.filter(F.forall(F.array(*[F.lit(i) for i in items]), lambda x: F.array_contains("items", x)))
        ante = baskets.filter(
            F.forall(F.array(*[F.lit(i) for i in rule.antecedent]), lambda x: F.array_contains("items", x))
        )
        assert rule.freq == both.count()
        assert abs(rule.support - rule.freq / n) < 1e-12
        assert abs(rule.confidence - rule.freq / ante.count()) < 1e-12
        assert rule.freq >= 0.05 * n and rule.confidence >= 0.5


def test_suite_never_joins_trips_with_their_times(spark, sf0001, scratch, monkeypatch):
    together = []
    monkeypatch.setattr(jobs, "SUITE_QUERIES", {"fares": lambda star: together.append(star.aligned) or A.fare_by_weekday(star)})
    assert jobs.star_analytics_suite(spark, sf0001, scratch).count() == 1
    assert together == [True]
