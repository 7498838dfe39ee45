"""URL rules, packing, mixing, WARC archives and the pipeline."""

import io
from collections import Counter, defaultdict

import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from fareline.llm import mixing, packing, queries, simhash, url_filter, warc
from fareline.llm.queries import URL_RULES
from fareline.session import materialize


def judge(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules_against_plain_matching(spark):
    urls = [None, "", "no scheme", "http://", "http://com", "http://com/", "https://A.Example.COM/en/x?y#z", "x://net/fr/",
            "http://www.example.com/en/1", "http://a.www.example.com/en/", "http://notexample.com/en/", "http://b.net/es/a",
            "http://b.net/es", "http://b.net?/es/", "http://b.net#/fr/", "a://b://net/fr/", "http://c.org/\nen", "http://x.com:80/",
            "http://" + "a." * 3000 + "com/" + "p/" * 5000]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)] + [(5, urls[5], "extra")],
                                  "page_id long, url string, host string")
    many = URL_RULES + [(f"h{i}.org", f"/p{i % 7}/", "block") for i in range(400)] + [("com", "/", "block")]
    for rules in (URL_RULES, many):
        best = {}
        for h, p, v in rules:
            best[h, p] = min(v, best.get((h, p), v))
        listed = spark.createDataFrame(rules, "host string, path string, verdict string")
        found = url_filter.judge_urls(pages, listed).collect()
        assert len(found) == len(urls) + 1
        for r in found:
            assert tuple(r)[1:] == judge(urls[r["page_id"]], [(*k, v) for k, v in best.items()])
    none = url_filter.judge_urls(pages, listed.limit(0)).collect()
    assert {r["verdict"] for r in none} == {"allow"} and len(none) == len(urls) + 1


def test_best_fit_picks_the_tightest_bin_without_conflict():
    assert packing.best_fit([6, 5, 4, 3], [None] * 4, [None] * 4, 10) == [(0, 0), (1, 0), (0, 6), (1, 5)]
    assert packing.best_fit([6, 5, 4], ["c", None, "c"], [None] * 3, 10) == [(0, 0), (1, 0), (1, 5)]
    bins = packing.best_fit([1] * 9, [None] * 9, ["s"] * 9, 10, max_per_source=2)
    assert max(Counter(b for b, _ in bins).values()) == 2


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    """The near copies are made up for the test; they differ in the last word."""
    texts = [" ".join(f"w{i}x{k}" for k in range(400)) for i in range(4)]
    docs = spark.createDataFrame([(10 * i + n, f"{t} end{n}", f"source{n}") for i, t in enumerate(texts) for n in range(3)]
                                 + [(None, texts[0] + " end0", "other")], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    groups = {(r["doc"], r["digest"]): r["root"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert len(set(groups.values())) < len(texts) * 3
    rows = queries.packed_documents(spark, str(tmp_path)).withColumn("digest", F.xxhash64("text")).collect()
    placed = Counter((r["sequence_id"], groups[r["doc_id"], r["digest"]]) for r in rows)
    assert len(rows) == 13 and max(placed.values()) == 1


def test_packing_is_a_partition_of_the_words(spark):
    texts = [f"{'w%d ' % i * (i * 7 % 90)}" for i in range(200)] + [None, "", "  \n", "long word " * 300] + ["copy of a text"] * 20
    docs = spark.createDataFrame([(i, t, "hot" if i % 3 else None, 1) for i, t in enumerate(texts)] + [(7, texts[7], "hot", 1)],
                                 "doc_id long, text string, source string, piece int")
    rows = packing.pack_documents(docs, capacity=100, shard_bytes=4000).collect()
    parts, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        parts[r["doc_id"]].append((r["piece"], r["text"]))
        if r["words"]:
            assert len(r["text"].split()) == r["words"]
            bins[r["sequence_id"]].append((r["position"], r["words"], r["doc_id"]))
        else:
            assert r["sequence_id"] is None
    for i, text in enumerate(texts):
        assert " ".join(t for _, t in sorted(parts[i])).split() == (text or "").split() * (2 if i == 7 else 1)
    for own in bins.values():
        own.sort()
        assert [p for p, _, _ in own] == [sum(w for _, w, _ in own[:k]) for k in range(len(own))]
        assert sum(w for _, w, _ in own) <= 100
        assert sum(texts[i] == "copy of a text" for _, _, i in own) <= 1
        assert sum(bool(i % 3) for _, _, i in own) <= packing.MAX_PER_SOURCE
    assert packing.pack_documents(docs.limit(0)).count() == 0


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, free = {}, sum(sizes.values()), set(names)
    while True:
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = 3 * sizes[s]
        left, free = left - sum(target[s] for s in over), free - over


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 40), "src%d" % (i % 7) if i % 2 else "hot") for i in range(700)]
    rows += [(900, "tiny source", "a"), (901, "null source here", None), (902, None, "b"), (903, "x " * 5000, "src3"), (5, rows[5][1], "src5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix, amounts = mixing.mix_sources(docs)
    found, again = amounts.collect(), mixing.mix_sources(docs.repartition(5))[1].collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    expected, taken = plain_targets(sizes), Counter()
    for r in found:
        assert r["taken"] <= 3 * r["size"] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    slots = mix.groupBy("slot").agg({"words": "sum", "source": "approx_count_distinct"}).collect()
    assert max(r[1] for r in slots) <= mixing.SLOT_WORDS
    # Any stretch of the mix holds about the hot source's share.
    own = Counter(r["slot"] // 10 for r in mix.where("source = 'hot'").select("slot").distinct().collect())
    share = expected["hot"] / sum(expected.values())
    assert all(abs(own[k] - 10 * share) <= 3 for k in range(len(slots) // 10 - 1))
    assert mixing.mix_sources(docs.limit(0))[1].count() == 0


def test_mixed_documents_keep_null_and_repeated_keys(spark):
    rows = [(i % 4 or None, f"{'w%d ' % i * 30}", "big" if i % 5 else "small", i) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times int")
    mixed = Counter(r["times"] for r in mixing.mixed_documents(docs).collect())
    taken = {r["draw"]: -(-r["taken"] // r["size"]) for r in mixing.mix_sources(docs)[1].collect()}
    draws = {r["times"]: r["draw"] for r in docs.select("times", mixing.row_draw(docs.doc_id, docs.text).alias("draw")).collect()}
    assert len(taken) == len(rows) and {i: mixed[i] for i in draws} == {i: taken[d] for i, d in draws.items()}
    assert {i % 4 for i in mixed} == {0, 1, 2, 3}


def test_archive_is_zstandard_with_a_leading_dictionary():
    records = [warc.make_record(str(i), f"http://a/{i}", f"<p>page {i} of many</p>".encode() * 9, None, "2024-01-01T00:00:00Z")
               for i in range(300)]
    for own in (records, records[:1]):
        out = io.BytesIO()
        warc.write_archive(out, own)
        assert list(warc.read_archive(io.BytesIO(out.getvalue()))) == own
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(out.getvalue()[:-5])))
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(zstandard.compress(b"no dictionary"))))


def test_warc_round_trip(spark, scratch):
    pages = [(4, "http://a/\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (8, "u", ""), (1, "u", "\r\n\r\nodd" * 100_000), (1, "v", "\r\n\r\nodd" * 100_000)]
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    for least, revisits in ((0, {4: 2, 9: 8}), (1, {4: 2})):
        rows = warc.read_warc(warc.write_warc(table, f"file://{scratch}/{least}", min_revisit_bytes=least)).collect()
        assert len(rows) == len(pages)
        for r in rows:
            payload = (next(h for i, _, h in pages if i == int(r["key"])) or "").encode()
            first = revisits.get(int(r["key"]))
            assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), warc.payload_digest(payload))
            assert (r["record_type"], r["refers_to"]) == (("response", None) if first is None else ("revisit", str(first)))
            assert (r["payload"] is None if first else bytes(r["payload"]) == payload)
    assert warc.read_warc(warc.write_warc(table.limit(0), f"file://{scratch}/none")).count() == 0
    keyless = spark.createDataFrame([(None, "u", "a"), (3, "u", "a"), (None, "u", "b"), (None, "u", "b")], table.select(
        "page_id", "url", "html").schema)
    rows = warc.read_warc(warc.write_warc(keyless, f"file://{scratch}/keyless")).collect()
    assert Counter((r["key"], r["record_type"], r["refers_to"]) for r in rows) == {
        (None, "revisit", "3"): 1, ("3", "response", None): 1, (None, "response", None): 2}


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = materialize(stage(spark, docs, sf0001))
        if name != "packing":
            assert kept.columns == docs.columns
        if name in ("language", "quality", "near_duplicates"):
            assert 0 < kept.count() <= docs.count() and kept.exceptAll(docs).count() == 0
        docs = kept
    assert docs.where("words > 0 and sequence_id is not null").count() == docs.count() > 0
    unstored = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        unstored = stage(spark, unstored, sf0001)
    assert materialize(unstored).count() == docs.count()
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def test_pipeline_keeps_columns_of_any_name(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    own = {name: F.concat(F.lit(name), "doc_id") for name in ("a.b", "_language", "_quality", "words", "size", "sequence_id")}
    docs = docs.withColumns(own).unionAll(docs.limit(50).withColumns(own).withColumn("text", F.lit(None).cast("string")))
    given = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf0001))
        assert docs.columns == given.columns and docs.where("text is null").isEmpty()
        assert not docs.isEmpty() and docs.distinct().exceptAll(given.distinct()).isEmpty()
    assert not corpus_pipeline.pack_sequences(spark, docs, sf0001).isEmpty()


def test_pipeline_of_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sf0001))
        assert docs.isEmpty()
