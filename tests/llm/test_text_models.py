"""Language, quality and toxicity: held-out accuracy, odd texts, and the pieces they are built from."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareline.llm import language, quality, queries, sampling, toxicity
from fareline.llm.text_batches import PIECE_BYTES, SPACE, SpanHasher, piece_groups, windows, word_spans

#: Made-up texts: null, empty, white space only, no letter, one word, very long.
ODD_TEXTS = [None, "", " \t\n", "123 !!", "word", "the and of " * 150_000, "x" * (3 * PIECE_BYTES)]


@pytest.fixture(scope="module")
def odd_texts(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(4, "word", "clash"), (None, "word", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def accuracy(rows, truth):
    return rows.where("held_out").join(truth, "doc_id").agg(F.avg(F.col("ok").cast("int"))).first()[0]


def test_pieces_hold_every_word_once():
    column = pa.array(ODD_TEXTS)
    words = np.zeros(len(column), dtype=int)
    for group in piece_groups(column):
        for piece in group:
            starts, _ = word_spans(SPACE[piece.data])
            words += np.bincount(piece.rows[piece.owner(starts)], minlength=len(column))
    assert words.tolist() == [len((t or "").split()) for t in ODD_TEXTS]


def test_windows_join_to_the_text():
    text = b"ab cde " * 1000 + b"z" * 500
    parts = [bytes(p) for p in windows(memoryview(text), 100)]
    assert b"".join(parts) == text and len(parts) > 50
    assert sum(len(p.split()) for p in parts) == len(text.split())


def test_span_hash_depends_on_content_only():
    data = np.frombuffer(b" abc xabc abd ", dtype=np.uint8)
    a, b, c = SpanHasher(data)(np.array([1, 6, 10]), np.array([4, 9, 13]))
    assert a == b != c


def test_language_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = queries.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert found.count() == docs.count()


def test_language_of_odd_texts(spark, sf001, odd_texts):
    model = language.fit_language_model(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = odd_texts.select("doc_id", language.language_of(model, odd_texts).alias("p")).select("doc_id", "p.*").collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == 9 and all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in range(4))
    assert found[5]["lang_pred"] == "en" and all(0 <= r["score"] <= 1 for r in rows)


#: Made-up texts, with and without letters, that share one batch.
NEIGHBOURS = ["The house is on the hill", None, "Der Hund liegt unter dem Tisch", "", "123 !!", "la casa de la playa es azul",
              "\u2764\ufe0f", "\u0301 7", " ", "x", "le chat est sous la table", "a " * 30, None, "Das ist ein Haus"]
LETTERLESS = {1, 3, 4, 6, 7, 8, 12}


def test_scores_do_not_depend_on_neighbours(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    known, good = language.fit_language_model(docs), quality.fit_quality_model(docs, labels)
    together = pa.array(NEIGHBOURS)
    best, score = language.score_languages(known, together)
    assert {i for i in range(len(together)) if best[i] == -1} == LETTERLESS
    single = [language.score_languages(known, together[i:i + 1]) for i in range(len(together))]
    assert [b[0] for b, _ in single] == best.tolist() and np.allclose([s[0] for _, s in single], score)
    alone = [quality.score_quality(good, together[i:i + 1], [])[0] for i in range(len(together))]
    assert np.allclose(alone, quality.score_quality(good, together, []), atol=1e-12)
    sketches = [sampling._sketches(together[i:i + 1])[0] for i in range(len(together))]
    assert sketches == sampling._sketches(together).tolist()
    rows = spark.createDataFrame(list(enumerate(NEIGHBOURS)), "i int, text string").coalesce(1)
    found = rows.select("i", language.language_of(known, rows).alias("p")).collect()
    assert {r["i"] for r in found if r["p"]["lang_pred"] == "und"} == LETTERLESS


def test_language_scores_equal_plain_naive_bayes(spark):
    """Log probabilities summed n-gram by n-gram, for made-up texts."""
    rng = np.random.default_rng(2)
    odds = np.log(rng.dirichlet(np.ones(language.BUCKETS), 3).T).astype(np.float32)
    model = language.LanguageModel(["a", "b", "c"], odds)
    texts = pa.array(["one two", "Uno dos tres", "x"])
    best, score = language.score_languages(model, texts)
    for i, text in enumerate(texts.to_pylist()):
        total, n = np.zeros(3), 0
        for word in text.lower().split():
            grams = [(" " + word)[k:k + 2] for k in range(len(word))] + [(" " + word)[k:k + 3] for k in range(len(word) - 1)]
            for gram in grams:  # the n-gram by itself has one more n-gram only if a space leads it
                piece = next(next(piece_groups(pa.array([gram.strip()]))))
                buckets = language.ngram_buckets(piece)[0]
                sizes = [2] * len(gram.strip()) + [3] * (len(gram.strip()) - 1)
                wanted = [b for k, (b, size) in enumerate(zip(buckets, sizes)) if size == len(gram)]
                total, n = total + odds[wanted[0 if gram[0] == " " else -1]], n + 1
        assert best[i] == total.argmax()
        shares = np.exp((total - total.max()) * min(n, language.EVIDENCE) / n)
        assert score[i] == pytest.approx(1 / shares.sum(), rel=1e-4)


def test_language_without_training_rows(spark, odd_texts):
    empty = odd_texts.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    model = language.fit_language_model(empty)
    assert {r[0]["lang_pred"] for r in odd_texts.select(language.language_of(model, odd_texts)).collect()} == {"und"}


def test_quality_and_toxicity_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    good = queries.document_quality(spark, sf001)
    assert accuracy(good, labels.select("doc_id", "quality")
                    .join(good.select("doc_id", "predicted"), "doc_id")
                    .select("doc_id", (F.col("quality") == F.col("predicted")).alias("ok"))) > 0.95
    toxic = queries.document_toxicity(spark, sf001)
    assert accuracy(toxic, labels.select("doc_id", "toxic").join(toxic.select("doc_id", "predicted"), "doc_id")
                    .select("doc_id", (F.col("toxic") == F.col("predicted")).alias("ok"))) > 0.9


def test_scores_of_odd_texts(spark, sf001, odd_texts):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    good = quality.quality_of(quality.fit_quality_model(docs, labels), odd_texts)
    toxic = toxicity.toxicity_of(toxicity.fit_toxicity_model(docs, labels), odd_texts)
    rows = odd_texts.select("doc_id", good.alias("good"), toxic.alias("toxic")).collect()
    assert len(rows) == 9 and all(0 <= r["good"] <= 1 and 0 <= r["toxic"] < 0.5 for r in rows)


def test_models_without_labels(spark, odd_texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    good = quality.quality_of(quality.fit_quality_model(odd_texts, labels), odd_texts)
    toxic = toxicity.toxicity_of(toxicity.fit_toxicity_model(odd_texts, labels), odd_texts)
    assert odd_texts.select(good.alias("good"), toxic.alias("toxic")).where("good between 0 and 1 and toxic <= 0.5").count() == 9


def test_pairs_of_the_factorisation_machine():
    """The linear-time score equals the sum over all pairs."""
    rng = np.random.default_rng(1)
    size, dense = quality.WORD_BUCKETS, len(quality.STATISTICS)
    model = quality.QualityModel(0.1, rng.normal(0, 1, size + dense), rng.normal(0, 1, (size + dense, 3)),
                                 np.zeros(dense), np.ones(dense))
    text = pa.array(["One two two three."])
    (_, _, bucket, value, stats), = quality.features(text)
    x = np.zeros(size + dense)
    x[bucket], x[size:] = value, np.clip(stats[0], -4, 4) / 4
    used = np.flatnonzero(x)
    logit = 0.1 + x @ model.weights + sum(
        model.factors[i] @ model.factors[j] * x[i] * x[j] for i in used for j in used if i < j)
    assert quality.score_quality(model, text, [])[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_restores_obfuscated_words(spark):
    """The corpus and the hidden words are made up for the test."""
    docs = spark.createDataFrame([("you loser are such an idiot and this is a stupid moron",)] * 5, "text string")
    characters = toxicity.fit_characters(docs).tolist()
    for hidden, plain in {"1d10t": "idiot", "i d i o t": "idiot", "m.o.r.o.n": "moron", "looos3r": "loser",
                          "$tupid": "stupid"}.items():
        assert toxicity.restore(hidden, characters) == plain


def test_hidden_words_count_as_toxic(spark):
    """The insults and their disguises are made up for the test."""
    plain = [f"the quiet river number {chr(97 + i % 26)}{chr(97 + i // 26)} runs past old houses and gardens" for i in range(120)]
    docs = spark.createDataFrame([(i, t + (" you idiot" if i % 2 else "")) for i, t in enumerate(plain)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity_model(docs, labels)
    new = spark.createDataFrame([("a calm river",), ("a calm 1d10t",), ("what an i d i o t you are",)], "text string")
    assert [r[0] >= 0.5 for r in new.select(toxicity.toxicity_of(model, new)).collect()] == [False, True, True]


@pytest.fixture(scope="module")
def insult_scores(spark):
    """Scores texts with a model of made-up insults."""
    plain = [f"the quiet river number {chr(97 + i % 26)}{chr(97 + i // 26)} runs past old houses and good gardens" for i in range(240)]
    insults = ["idiot", "moron", "stupid"]
    docs = spark.createDataFrame([(i, t + (f" you {insults[i // 2 % 3]}" if i % 2 else "")) for i, t in enumerate(plain)],
                                 "doc_id long, text string")
    model = toxicity.fit_toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))

    def scores(texts):
        new = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
        return {r["text"]: r["score"] for r in new.select("text", toxicity.toxicity_of(model, new).alias("score")).collect()}

    return scores


def test_every_kind_of_disguise_is_found(insult_scores):
    """The disguises are made up for the test."""
    hidden = ["idio7", "stuupid", "morron", "id iot", "stu pid", "i d i o t", "i  d  i  o  t", "m.0.r.0.n", "id i0t", "m-o-r-o-n"]
    found = insult_scores([f"a calm {h} there" for h in hidden])
    assert {t for t, score in found.items() if score < 0.5} == set()
    calm = insult_scores(["a calm river!", "good old houses + gardens", "a b c", "number 5 runs past 10 houses"])
    assert max(calm.values()) < 0.5


def test_plain_insults_beside_signs_are_found_once(insult_scores):
    """The insults are made up for the test."""
    found = insult_scores([f"a calm {h} there" for h in ["idiot", "@idiot", "river!idiot", "|idiot|", "idiot!", "|m0ron|"]])
    assert {t for t, score in found.items() if score < 0.5} == set()
    assert found["a calm |idiot| there"] == pytest.approx(found["a calm idiot there"])


def test_hidden_words_anywhere_in_a_long_passage(spark):
    """The corpus and the hidden words are made up for the test."""
    docs = spark.createDataFrame([("you loser are such an idiot and this is a stupid moron",)] * 5, "text string")
    restorer = toxicity._Restorer(toxicity.fit_characters(docs))
    for shift in range(0, 12):
        written = b"x" * shift + b" , " + b" ".join(b"1 d 1 0 t ," for _ in range(60))
        data = np.frombuffer(written, dtype=np.uint8)
        restored = restorer(data, np.array([0]), np.array([len(data)])).tobytes()
        assert len(restored) == len(written) and restored.split().count(b"idiot") == 60
