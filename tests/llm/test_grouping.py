"""SimHash groups, vector groups, components and top-k search against brute force on small rows."""

import math
import random

import numpy as np
import pytest
import xxhash

from fareline.llm import simhash, top_k, vector_dedup
from fareline.llm.components import connected_components


def components(items, linked):
    """Smallest member of each item's component, by repeated relaxation."""
    low = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if low[a] != low[b] and linked(a, b):
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    joined = {frozenset(x) for x in links}
    nodes = sorted({x for link in links for x in link})
    expected = components(nodes, lambda a, b: frozenset((a, b)) in joined)
    assert {n: found.get(n, n) for n in nodes} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_over_windows():
    text = "Some Words that\tre-appear\u00c9 " * 60_000
    assert simhash.fingerprint(memoryview(text.encode())) & (1 << 64) - 1 == plain_fingerprint(text)


def test_links_of_planted_distances(spark):
    """Fingerprints at distances 0 to 5 around random centres, as made-up input for the search alone."""
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints.add(centre)
        for distance in (1, 2, 3, 3, 3, 4, 5):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), distance)))
        band = rng.choice(simhash.BANDS)  # all three bits in one band
        prints.add(centre ^ sum(1 << b for b in rng.sample(range(band[0], band[0] + band[1]), 3)))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = sorted(signed(x) for x in prints)
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    close = connected_components(simhash.close_links(rows))
    grouped = rows.withColumnRenamed("fingerprint", "node").join(close, "node", "left").fillna(0, []).selectExpr(
        "node", "coalesce(component, node) component")
    every = grouped.selectExpr("node a", "component b").unionAll(simhash.odd_links(grouped))
    found = {r["node"]: r["component"] for r in connected_components(every).collect()}
    expected = components(values, lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1") <= 3)
    assert {v: found.get(v, v) for v in values} == expected


def test_document_groups(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    near = base[:200] + ["other"] + base[201:]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), None, "", "two words", "TWO  words", "alone", None,
             " ".join(f"v{rng.randrange(500)}" for _ in range(300))]
    rows = [(i + 3, t, "extra") for i, t in enumerate(texts)] + [(3, texts[0], "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    expected = components(sorted(prints), lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 3)
    for r in found:
        assert r["fingerprint"] & (1 << 64) - 1 == prints[r["doc"]] and r["component_id"] == expected[r["doc"]]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_document_stays_of_every_group_despite_null_and_repeated_keys(spark):
    rng = random.Random(8)
    one, two, three = (" ".join(f"{c}{rng.randrange(900)}" for _ in range(80)) for c in "abc")
    rows = [(5, one), (5, two), (5, two), (7, one), (None, two), (None, three), (None, three)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, doc int"))
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [(one, 5), (two, 5), (three, None)]


ODD_VECTORS = [None, [], [0.0, 0.0, 0.0], [1.0, None, 0.0], [float("nan"), 1.0, 0.0], [float("inf"), 1.0, 0.0], [1.0, 0.0]]


def vectors(seed, n):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 3))
    return [[float(x) for x in np.float32(centres[i % 6] + rng.normal(0, 0.3, 3))] for i in range(n)]


def test_vector_groups_against_all_pairs(spark):
    rows = [(i, v, i % 3 if i % 11 else None) for i, v in enumerate(vectors(1, 160) + ODD_VECTORS)]
    rows += [(1000 + i, rows[5][1], 2) for i in range(30)]  # copies of one vector
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = {i: (np.array(v), k) for i, v, k in rows if v and k is not None and all(
        x is not None and math.isfinite(x) for x in v) and any(v)}

    def linked(a, b):
        if a == b or a not in usable or b not in usable:
            return False
        (x, k), (y, m) = usable[a], usable[b]
        return k == m and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    ids = [r[0] for r in rows]
    low = components(ids, linked)
    expected = {i: (sum(linked(i, j) for j in ids), low[i], low[i] == i) for i in ids}
    for block_rows in (4096, 12):  # one cell; many pivots, replicas and blocks
        found = vector_dedup.near_duplicate_vectors(table, block_rows=block_rows).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == expected
        assert len(found) == len(rows)
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [4096, 30])
def test_top_k_against_all_scores(spark, block_rows):
    rows = [(i, v, 0) for i, v in enumerate(vectors(2, 150) + ODD_VECTORS)] + [(500 + i, [1.0, 1.0, 1.0], 0) for i in range(9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found = top_k.top_k(table, table.vec_id % 10 == 0, 5, scale=256.0, block_rows=block_rows).collect()
    valid = {i: np.floor(256 * np.array(v)) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in valid:
        if q % 10 == 0:
            scored = sorted((-(valid[q] @ x), i) for i, x in valid.items() if i != q and len(x) == len(valid[q]))[:5]
            expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_threshold_search_stops_early():
    """One dominant dimension: the answer stands at the head of its list."""
    rng = np.random.default_rng(0)
    data = rng.normal(0, 0.01, (4000, 4))
    data[:, 0] = np.arange(4000)
    lists = top_k.SortedLists(np.arange(4000), data)
    ids, _ = lists.search(np.array([1.0, 0, 0, 0]), 3999, 3)
    assert ids.tolist() == [3998, 3997, 3996]
    lists.vectors = np.zeros(())  # a zero query has to read all of the list, a good one does not
    with pytest.raises(ValueError):
        lists.search(np.zeros(4), -1, 3)
