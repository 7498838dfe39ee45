"""Quality rules as weak supervision: rules vote on each text, and a latent class model weighs the votes.

No rule is right about every text, so none may reject one alone.  Each rule looks
at one statistic of the text and votes that it is good, votes that it is poor, or
abstains.  Expectation-maximisation over all texts estimates how often each rule
votes either way on good and on poor texts, without any label, and these accuracies
turn the votes on a text into the probability that it is good.

A rule is assumed to be right at least half of the time that it votes, so that the
two classes keep their meaning, and an abstention tells nothing.

Texts with equal votes are alike to the model, so the steps run on a table with one
row for each combination of votes, which does not grow with the texts.  All of it is
built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.ml.feature import NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.session import materialize

#: A text with fewer words, or with a larger percentage of words in repeated windows, fails before any vote.
MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW_WORDS = 10, 20, 5
#: Least probability of being good with which a text is kept.
MIN_GOOD = 0.5
#: Steps at most, and the change of all estimates below which they end.
MAX_STEPS, TOLERANCE = 100, 1e-4
#: Bounds of a rule's accuracy, and of the share of good texts.
LEAST_ACCURACY, MOST_ACCURACY = 0.5, 0.99
LEAST_SHARE, MOST_SHARE = 0.01, 0.99

WORD, NO_SPACE = r"[^\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(windows: Column, size: int = WINDOW_WORDS) -> Column:
    """Number of words that lie in a window of ``size`` words which occurs more than once in the text."""
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda so_far, at: F.struct(
            (at + size).alias("end"), (so_far["n"] + F.least(F.lit(size), at + size - so_far["end"])).alias("n")),
            lambda so_far: so_far["n"])

    def places(marked: Column) -> Column:
        # Equal windows are neighbours in the sorted array; get() is null beyond its ends.
        equal = lambda at, own: F.coalesce(F.get(marked, at)["hash"] == own["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(marked, lambda own, i: equal(i - 1, own) | equal(i + 1, own)),
                                        lambda own: own["at"]))

    marked = F.sort_array(F.transform(windows, lambda own, i: F.struct(F.xxhash64(own).alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered(_let(marked, places)))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NO_SPACE))
    return _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the counts that the rules look at, for every row; a null text counts as an empty one."""
    own = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "parts", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    own = NGram(n=WINDOW_WORDS, inputCol="parts", outputCol="windows").transform(own)
    number = lambda pattern: F.regexp_count("text", F.lit(pattern))
    counts = {
        "n_words": F.size("parts"), "word_chars": F.length(F.array_join("parts", "")), "n_symbols": number(r"[#*$%&|<>]"),
        "n_dup_lines": repeated_lines(F.col("text")), "n_repeat_words": repeated_words(F.col("windows")),
        "n_letters": number(r"\p{L}"), "n_upper": number(r"\p{Lu}"), "n_stops": number(r"[.!?]")}
    return own.select(F.col("key").alias(key), *[c.cast("long").alias(n) for n, c in counts.items()])


@dataclass(frozen=True)
class Rule:
    """Votes on ``part`` as a percentage of ``whole``: good within one range, poor outside the other, else an abstention."""

    part: str
    whole: str
    good: tuple[int, int]
    poor: tuple[int, int]

    def vote(self) -> Column:
        """1, -1 or 0."""
        percent, of = 100 * F.col(self.part), F.col(self.whole)
        return F.when((percent >= self.good[0] * of) & (percent <= self.good[1] * of), 1).when(
            (percent < self.poor[0] * of) | (percent > self.poor[1] * of), -1).otherwise(0)


#: The rules, by name, on the columns of :func:`text_statistics`.
RULES = {
    "symbols": Rule("n_symbols", "n_words", good=(0, 1), poor=(0, 10)),
    "repeats": Rule("n_repeat_words", "n_words", good=(0, 5), poor=(0, 10)),
    "capitals": Rule("n_upper", "word_chars", good=(0, 10), poor=(0, 30)),
    "sentences": Rule("n_stops", "n_words", good=(2, 25), poor=(1, 50)),
    "letters": Rule("n_letters", "word_chars", good=(95, 100), poor=(90, 100)),
}


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and how often each rule is right when it votes on a good and on a poor text."""

    good_share: float
    on_good: dict[str, float]
    on_poor: dict[str, float]

    def probability(self) -> Column:
        """Probability that a text with these votes (columns named as the rules) is good."""
        odds = F.lit(log(self.good_share / (1 - self.good_share)))
        for name in self.on_good:
            good, poor = self.on_good[name], self.on_poor[name]
            odds += F.when(F.col(name) == 1, log(good / (1 - poor))).when(F.col(name) == -1, log((1 - good) / poor)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    def distance(self, other: VoteModel) -> float:
        return max(abs(self.good_share - other.good_share), *(abs(mine[n] - theirs[n]) for n in self.on_good for mine, theirs in (
            (self.on_good, other.on_good), (self.on_poor, other.on_poor))))


def _estimated(votes: DataFrame, names: list[str], good: Column) -> VoteModel:
    """The model that fits best if each combination of votes is good with probability ``good``."""
    poor = 1 - good
    total = lambda weight, where: F.coalesce(F.sum(F.when(where, weight * F.col("texts"))), F.lit(0.0))
    sums = [total(good, F.lit(True)).alias("good"), total(poor, F.lit(True)).alias("poor")]
    for n in names:
        sums += [total(good, F.col(n) == 1).alias(f"{n}_good_right"), total(good, F.col(n) != 0).alias(f"{n}_good"),
                 total(poor, F.col(n) == -1).alias(f"{n}_poor_right"), total(poor, F.col(n) != 0).alias(f"{n}_poor")]
    found = votes.agg(*sums).first()
    # One imagined text more on either side keeps the estimates defined without any texts.
    rate = lambda part, whole: (part + 1) / (whole + 2)
    right = lambda n, kind: min(max(rate(found[f"{n}_{kind}_right"], found[f"{n}_{kind}"]), LEAST_ACCURACY), MOST_ACCURACY)
    share = rate(found["good"], found["good"] + found["poor"])
    return VoteModel(min(max(share, LEAST_SHARE), MOST_SHARE), {n: right(n, "good") for n in names}, {n: right(n, "poor") for n in names})


def fit_vote_model(votes: DataFrame, names: list[str]) -> VoteModel:
    """Estimate the accuracy of each rule from its votes (1, -1 or 0) on all texts.

    The first step trusts the plain filter, which takes a text for poor if any rule votes so.
    """
    votes = materialize(votes.groupBy(*names).agg(F.count(F.lit(1)).alias("texts")).coalesce(1), "votes")
    rejected = F.least(*[F.col(n) for n in names], F.lit(1)) == -1
    model = _estimated(votes, names, F.when(rejected, 0.1).otherwise(0.9))
    for _ in range(MAX_STEPS):
        last, model = model, _estimated(votes, names, model.probability())
        if model.distance(last) < TOLERANCE:
            break
    return model


def judge_quality(docs: DataFrame, rules: dict[str, Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics, votes, probability of being good and verdict (``kept``) of every text.

    Texts of fewer than ``MIN_WORDS`` words or with too many repeated words fail the
    base check (``base_failed``), take no part in the estimates and are not kept.  A null
    text counts as an empty one.  Every row is judged by itself, so repeated rows and null
    keys stay; equal texts get equal verdicts; other columns of ``docs`` play no role.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = materialize(text_statistics(docs, key, text), "text-statistics").select(
        "*", failed.alias("base_failed"), *[rule.vote().alias(name) for name, rule in rules.items()])
    model = fit_vote_model(judged.where(~F.col("base_failed")), list(rules))
    return judged.withColumn("good", model.probability()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good") >= MIN_GOOD))
