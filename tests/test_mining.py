"""Basket mining: reference SQL on the trip tables, brute force on small made-up baskets."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from fareline.functions.columns import bin_column
from fareline.operators import baskets_sql as Q
from fareline.plans import catalog
from fareline import schema as S
from tests.helpers import assert_same_rows

CASES = [
    ("bin_trips", Q.BIN_TRIPS_SQL),
    ("trip_baskets", Q.TRIP_BASKETS_SQL),
    ("basket_items", Q.BASKET_ITEMS_SQL),
    ("frequent_items", Q.FREQUENT_ITEMS_SQL),
    ("candidate_itemsets", Q.CANDIDATE_ITEMSETS_SQL),
    ("count_itemsets", Q.COUNT_ITEMSETS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, sf001), sf001, sql)


def baskets_frame(spark, baskets):
    return spark.createDataFrame([(i, sorted(set(b))) for i, b in enumerate(baskets)], "tid long, items array<string>")


def brute_force(baskets, min_count, max_size=None):
    counts = Counter()
    for b in baskets:
        items = sorted(set(b))
        for k in range(1, (max_size or len(items)) + 1):
            for c in combinations(items, k):
                counts[c] += 1
    return {c: n for c, n in counts.items() if n >= min_count}


def mined(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


def test_levels_and_supports_of_the_trip_itemsets(spark, sf0001):
    baskets = [r["items"] for r in catalog.trip_baskets(spark, sf0001).collect()]
    want = brute_force(baskets, S.DEFAULT_MIN_COUNT)
    assert want and {r["k"]: r["n"] for r in catalog.itemset_levels(spark, sf0001).collect()} == Counter(map(len, want))
    support = {tuple(r["items"]): (r["freq"], r["support"]) for r in catalog.itemset_support(spark, sf0001).collect()}
    assert support == {c: (n, n / len(baskets)) for c, n in want.items()}
    rows = sum(map(len, baskets))
    support = {tuple(r["items"]): (r["freq"], r["support"]) for r in catalog.item_row_support(spark, sf0001).collect()}
    assert support == {c: (n, n / rows) for c, n in want.items() if len(c) <= 4}


def test_bin_edges(spark):
    tips = [Decimal("-1"), Decimal("0"), Decimal("49.99"), Decimal("50"), Decimal("100"), None]
    df = spark.createDataFrame([(t,) for t in tips], "tip decimal(12,2)")
    got = [r[0] for r in df.select(bin_column(df.tip, S.TIP_BINS)).collect()]
    assert got == ["other", "<50", "<50", "50-100", "100+", None]
    nan = spark.createDataFrame([(float("nan"),), (10.0,)], "x double")
    assert [r[0] for r in nan.select(bin_column(nan.x, S.DISTANCE_BINS)).collect()] == ["other", "10+"]


def rule_set_trips(spark):
    rows = []
    for i in range(2000):
        r = i % 100
        fare, total = (150, 152) if r == 6 else (10, 12)
        rows.append(
            (i, 6 if r == 7 else 1, Decimal(2 if r % 2 == 0 else 7), "N", Decimal(fare), Decimal(2), Decimal(0),
             Decimal(total), 2 if r < 6 else 1, 1 + r % 2, 1 + r % 4, 1 + r % 5)
        )
    schema = (
        "id long, passengercount int, tripdistance decimal(12,2), storeandfwdflag string, fareamount decimal(12,2), "
        "tipamount decimal(12,2), tollsamount decimal(12,2), totalamount decimal(12,2), ratecode int, paymenttype int, "
        "pickuplocation int, dropofflocation int"
    )
    return spark.createDataFrame(rows, schema)
