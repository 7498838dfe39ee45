"""Hard negatives against brute force on small made-up vectors."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from fareline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id int, part string"


def test_curve_visits_every_cell_by_single_steps():
    for width, bits in ((2, 3), (3, 2), (4, 1)):
        cells = np.array(list(itertools.product(range(2 ** bits), repeat=width)))
        places = hard_negatives.hilbert_positions(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def brute_force(rows, is_anchor, positives, negatives, band):
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and all(
        x is not None and math.isfinite(x) for x in r[1])]
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in usable]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for i, v, label in {r[0]: r for r in sorted(whole, key=lambda r: (r[2], r[1]), reverse=True)}.values():
        if not is_anchor(i):
            continue
        scored = sorted((-dot(v, w), j, other == label) for j, w, other in whole if j != i)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            hits = [s for s in scored if not s[2] and band[0] * -score <= 100 * -s[0] <= band[1] * -score][:negatives]
            found |= {(i, positive, rank, j, -score, -own) for rank, (own, j, _) in enumerate(hits, 1)}
    return found


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 10)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(400):
        centre = rng.choice(centres)
        rows.append((i, [x + rng.gauss(0, 0.4) for x in centre], 0 if i % 3 else rng.randrange(4), 1, "x"))
    rows += [(1000 + i, list(rows[8][1]), i % 2, None, None) for i in range(60)]  # one vector many times
    rows += [(2000, None, 1, 1, ""), (2005, [], 1, 1, ""), (2010, [1.0, None, 1.0], 1, 1, ""), (2015, [math.nan] * 6, 1, 1, ""),
             (None, [0.5] * 6, 1, 1, ""), (2020, [0.5] * 6, None, 1, ""), (2025, [2.0, 1.0], 1, 1, ""), (2030, [0.0] * 6, 1, 1, "")]
    for positives, negatives, band in ((5, 3, (50, 95)), (2, 40, (0, 100))):
        found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, positives, negatives, band)
        assert {tuple(r) for r in found.collect()} == brute_force(rows, lambda i: i % 5 == 0, positives, negatives, band)


def test_repeated_and_missing_rows(spark):
    rows = [(0, [1.0, 0.0], 1, 1, ""), (1, [1.0, 0.0], 1, 1, ""), (1, [1.0, 0.0], 1, 1, ""), (2, [0.9, 0.0], 2, 1, "")]
    table = spark.createDataFrame(rows + rows[:1], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") == 0, 5, 3)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 256 * 256, 256 * 230)]
    assert hard_negatives.hard_negatives(table, F.col("vec_id") == 9, 5, 3).count() == 0
    assert hard_negatives.hard_negatives(table.where("vec_id < 0"), F.lit(True), 5, 3).count() == 0
    assert hard_negatives.hard_negatives(table.where("label = 1"), F.lit(True), 5, 3).count() == 0
