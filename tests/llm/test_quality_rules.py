"""Quality rules: statistics against plain Python, and votes that are weighed without labels."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fareline.llm import quality_rules

SPACE = " \t\n\x0b\x0c\r"


def plain_statistics(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def clean_text(rng):
    words = [f"{rng.choice('bdfglmn')}{rng.choice('aeiou')}{rng.choice('lnrst')}{rng.choice(['en', 'a', 'ing', ''])}" for _ in range(80)]
    return ". ".join(" ".join(words[i:i + 10]).capitalize() for i in range(0, 80, 10)) + "."


def test_statistics_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "one", "a b c d e " * 3, "a a a a a a a", "x\ny\nx\n\n\nx ", "\U0001f600 é́ \xa0b", "### <b> 5% |"]
    texts += [" ".join(rng.choices("abc", k=rng.randint(0, 60))).replace(" c ", "\n") for _ in range(40)]
    texts += ["long words of a text that never ends " * 4000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    found = {r["doc_id"]: tuple(r)[1:6] for r in quality_rules.text_statistics(rows).collect()}
    assert found == {i: plain_statistics(text) for i, text in enumerate(texts)}


def test_votes_are_weighed_without_labels(spark):
    """Made-up texts of three kinds: clean, full of symbols, and clean with one rule against them."""
    rng = random.Random(2)
    clean = [clean_text(rng) for _ in range(60)]
    spoilt = [" ".join(w + "&&&" for w in clean_text(rng).split()) for _ in range(25)]
    without_stops = [clean_text(rng).replace(".", "") for _ in range(3)]
    odd = [None, "", "too short", "again and again and again " * 20]
    texts = clean + spoilt + without_stops + odd + [clean[0]]
    rows = spark.createDataFrame([(i, t, True, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean, symbols int")
    judged = {r["doc_id"]: r for r in quality_rules.judge_quality(rows).collect()}
    kept = [judged[i]["kept"] for i in range(len(texts))]
    assert kept == [True] * 60 + [False] * 25 + [True] * 3 + [False] * 4 + [True]
    assert [judged[i]["base_failed"] for i in range(88, 92)] == [True] * 4


def test_clean_texts_stay_when_there_are_no_others(spark):
    rng = random.Random(3)
    rows = spark.createDataFrame([(i % 5, clean_text(rng)) for i in range(40)], "doc_id long, text string")
    assert quality_rules.judge_quality(rows).where("kept").count() == 40
    assert quality_rules.judge_quality(rows.where(F.lit(False))).count() == 0
