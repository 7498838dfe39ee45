"""SimHash near-duplicate detection by meet-in-the-middle ball hashing.

A fingerprint has one bit for each of the 64 bits of the shingle hashes: the
bit is set if more than half of the hashes have it.  Two documents are linked
when their fingerprints differ in at most three bits, and a group of
near-duplicates is a connected component of such links.

Links are found by meeting in the middle.  Every distinct fingerprint emits all
variants within half the radius (one flipped bit), and rows are shuffled on the
variants:

* Fingerprints that share a full variant differ in at most two bits, without
  exception, so neighbours in a variant's sorted list are linked at once.  At
  most 65 fingerprints can share one, so no group is large.
* Three differing bits are an odd distance, which two balls of radius one miss
  by a bit.  Blanking one of three bands that holds a differing bit leaves at
  most two, so variants of the fingerprint with each band blanked meet.  Only
  variants that still hold documents of different groups are paired, and every
  pair is checked on all 64 bits.

Copies share a fingerprint and are collapsed before all this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.text_batches import byte_view, windows
from fareline.session import materialize

HASH_SEED = 42
#: First bit and width of the bands that are blanked in turn; together they cover all 64 bits.
BANDS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 3

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: memoryview, shingle_words: int = 3) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit number; zero for a text without words."""
    ones, total, tail = np.zeros(64, dtype=np.int64), 0, []

    def add(words: list[bytes], size: int) -> None:
        nonlocal ones, total
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        hash_of = xxhash.xxh64_intdigest
        hashes = np.array([hash_of(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], dtype=np.uint64)
        planes = hashes.view(np.uint8).reshape(-1, 8).astype(np.int64) + np.arange(0, 2048, 256)
        ones += (np.bincount(planes.ravel(), minlength=2048).reshape(8, 256) @ _BITS).ravel()
        total += len(hashes)

    for part in windows(text):
        words = tail + bytes(part).lower().split()
        if len(words) >= shingle_words:
            add(words, shingle_words)
        tail = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not total and tail:
        add(tail, len(tail))
    bits = np.packbits((2 * ones > total), bitorder="little") if total else np.zeros(8, dtype=np.uint8)
    return int(bits.view(np.int64)[0])


def with_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """``doc`` (the key), ``digest`` (hash of the text) and ``fingerprint`` of every document.

    A null text has the fingerprint of an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            view, offsets = byte_view(batch.column(2))
            values = [fingerprint(view[offsets[i]:offsets[i + 1]], shingle_words) for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values, type=pa.int64())],
                                             names=["doc", "digest", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("digest"), F.col(text).alias("text")).mapInArrow(
        run, f"doc {kind}, digest bigint, fingerprint bigint")


def _flips(value: Column, bits) -> Column:
    """The value itself and the value with each one of ``bits`` flipped, one row each."""
    masks = [0] + [(1 << b) - (1 << 64 if b == 63 else 0) for b in bits]
    return F.explode(F.array(*[value.bitwiseXOR(F.lit(m).cast("long")) for m in masks]))


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def close_links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints at two or fewer differing bits.

    Members of a variant are chained in order instead of paired, so the links
    grow with the fingerprints and not with the square of a group.
    """
    variants = prints.select("fingerprint", _flips(F.col("fingerprint"), range(64)).alias("variant"))
    before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    return variants.select(before.alias("a"), F.col("fingerprint").alias("b")).where("a is not null").distinct()


def odd_links(grouped: DataFrame) -> DataFrame:
    """Links at up to three bits between fingerprints (``node``) of different groups (``component``)."""
    bands = []
    for k, (low, width) in enumerate(BANDS):
        band = ((1 << width) - 1) << low
        kept = F.col("node").bitwiseAND(_signed(((1 << 64) - 1) ^ band))
        bands.append(grouped.select("node", "component", F.lit(k).alias("band"), _flips(
            kept, [b for b in range(64) if not band >> b & 1]).alias("variant")))
    rows = bands[0].unionAll(bands[1]).unionAll(bands[2])
    here = Window.partitionBy("variant", "band")
    mixed = materialize(
        rows.withColumn("low", F.min("component").over(here)).withColumn("high", F.max("component").over(here))
        .where("low < high").select("variant", "band", "node", "component"), "simhash-variants")
    left, right = mixed.alias("l"), mixed.alias("r")
    near = F.bit_count(F.col("l.node").bitwiseXOR(F.col("r.node"))) <= MAX_DISTANCE
    return left.join(right, (F.col("l.variant") == F.col("r.variant")) & (F.col("l.band") == F.col("r.band"))
                     & (F.col("l.component") < F.col("r.component")) & near).select(
        F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc`` (the key), ``fingerprint`` (long), ``component_id``, the
    smallest key of the documents reachable over links of at most three bits,
    ``root``, a fingerprint that only this group has, and ``digest``, a hash of
    the text.  Documents without words have fingerprint zero and are linked like
    any other.  Repeated rows are returned as often as they occur.  A null key is
    nobody's component unless the whole group has none.
    """
    printed = materialize(with_fingerprints(docs, key, text, shingle_words), "simhash-prints")
    firsts = materialize(printed.groupBy("fingerprint").agg(F.min("doc").alias("first_doc")), "simhash-distinct")
    links = materialize(close_links(firsts.select("fingerprint")), "simhash-links")
    grouped = materialize(
        firsts.select(F.col("fingerprint").alias("node")).join(connected_components(links), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component")), "simhash-groups")
    bridges = grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a <> b").unionAll(
        odd_links(grouped))
    final = connected_components(bridges)
    roots = firsts.join(final, firsts.fingerprint == final.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = materialize(roots.join(smallest, "root").select("fingerprint", "component_id", "root"), "simhash-components")
    return printed.join(groups, "fingerprint").select("doc", "fingerprint", "component_id", "root", "digest")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest key, with all its columns.

    A null key comes last.  If the key has several rows in the group, one of them
    stays; rows that share a key but belong to different groups do not compete.
    """
    first = F.min(F.struct(F.col("doc").isNull(), "doc", "digest")).alias("first")
    kept = near_duplicate_groups(docs, key, text, shingle_words).groupBy("root").agg(first).select("first.doc", "first.digest")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(key).alias("own_key"),
                       F.xxhash64(text).alias("own_digest"))
    same = F.col("own_key").eqNullSafe(F.col("doc")) & (F.col("own_digest") == F.col("digest"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["own_key", "own_digest"]).select("document.*")
