"""Collocations against brute force over made-up texts."""

import random
import re
from collections import Counter

import pytest

from fareline.llm import collocations


def brute_force(rows, top, min_count):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for run in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^ \t]+", run)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in candidates.items():
            longer = [b for p, b in candidates.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("top,slice_bytes", [(6, 8 << 20), (15, 300), (4000, 8 << 20)])
def test_equals_brute_force(spark, monkeypatch, top, slice_bytes):
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(collocations, "FIRST_FRONTIER", 1)  # so that the frontier has to move on
    monkeypatch.setattr(collocations, "NEXT_FRONTIER", 2)
    rng = random.Random(top)
    words = ["Éa", "the", "THE", "of", "x#", "\xa0", "\U0001f600"] + [f"w{i}" for i in range(25)]
    rows = []
    for _ in range(150):
        text = "".join(rng.choice(words[:rng.choice((8, 32))]) + rng.choice([" ", " ", " ", " \t", ". ", "\n", ","]) for _ in range(rng.randint(0, 60)))
        text += rng.choice(["", " New  York City", " in spite of it", "said new york"])
        rows.append((text, rng.choice(["en", "en", "de", None, "und"])))
    rows += [(None, "en"), ("", "fr"), (" .\n", None), ("one", "it"), ("again and again " * 400, "de")] + rows[:3] * 5
    table = spark.createDataFrame([(*r, 1, "p") for r in rows], "text string, lang string, a int, phrase string").coalesce(2)
    found = collocations.collocations(table, top, 4)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, top, 4)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string"), 5).count() == 0
