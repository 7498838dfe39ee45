"""Best-fit packing of documents into training sequences, under conflict constraints.

A sequence holds a fixed number of words.  It takes no two documents of one
duplicate cluster, and at most a few of one source.  Open sequences are kept in
order of their free room, each with bitmaps of its clusters and sources.  A
document goes to the tightest sequence that has room and no conflict: the search
starts at the first sequence with enough room and steps on to its successors.

Documents are dealt by a hash of key and text into shards of bounded text, which are packed
independently, so no source, key or cluster, however large, meets in one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.text_batches import SPACE, word_spans

#: Words of a sequence, documents of one source that it takes at most, and bytes of text in a shard.
SEQUENCE_WORDS, MAX_PER_SOURCE, SHARD_BYTES = 2048, 4, 8 << 20


def best_fit(sizes: list[int], clusters: list, sources: list, capacity: int = SEQUENCE_WORDS,
             max_per_source: int = MAX_PER_SOURCE) -> list[tuple[int, int]]:
    """Bin and offset of each item, in bins of ``capacity``; sizes are from 1 to ``capacity``.

    Items are placed from the largest to the smallest.  Items of one (non-null)
    cluster never share a bin, nor do more than ``max_per_source`` of a source.
    """
    def numbered(values: list, more_than: int) -> dict:
        return {v: i for i, v in enumerate(v for v, n in Counter(values).items() if n > more_than and v is not None)}

    # Only clusters and sources that can conflict need bits: one for a cluster, max_per_source for a source.
    cluster_bit, source_bits = numbered(clusters, 1), numbered(sources, max_per_source)
    full = (1 << max_per_source) - 1
    open_bins: list[tuple[int, int]] = []  # free room and number, in order
    cluster_map: list[int] = []
    source_map: list[int] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        own = 1 << cluster_bit[clusters[item]] if clusters[item] in cluster_bit else 0
        shift = source_bits[sources[item]] * max_per_source if sources[item] in source_bits else None
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins):
            number = open_bins[at][1]
            if not cluster_map[number] & own and (shift is None or source_map[number] >> shift & full != full):
                break
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(cluster_map)
            cluster_map.append(0)
            source_map.append(0)
        placed[item] = (number, capacity - room)
        cluster_map[number] |= own
        if shift is not None:
            taken = source_map[number] >> shift & full
            source_map[number] |= (taken + 1) << shift  # the lowest free bit of the source
        if room > size:
            insort(open_bins, (room - size, number))
    return placed


_FIELDS = (("piece", pa.int32()), ("first_word", pa.int64()), ("words", pa.int64()), ("sequence_id", pa.string()),
           ("position", pa.int64()), ("text", pa.string()))


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                   cluster: str | None = None, groups: DataFrame | None = None, capacity: int = SEQUENCE_WORDS,
                   max_per_source: int = MAX_PER_SOURCE, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` words.

    Words are runs of characters other than ASCII white space.  A longer
    document is cut into pieces of ``capacity`` words, the last of which is
    packed like a short document.  ``cluster`` names a column of duplicate
    clusters; without it, documents with equal texts form one.  ``groups``, as
    returned by ``simhash.near_duplicate_groups`` for these documents, makes each
    near-duplicate group a cluster instead.  A null source sets no limit.

    Returns a row for each piece: ``key``, ``piece``, ``first_word``, ``words``,
    ``sequence_id``, ``position`` (words before it in the sequence) and its
    ``text``.  A document without words has one row, with zero words and a null
    sequence.  Repeated rows are packed as often as they occur, apart from each other.
    """
    if cluster and groups is not None:
        raise ValueError("give either cluster or groups")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    mark = F.col(cluster) if cluster else F.xxhash64(text)

    def shard(key: Column, digest: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit("shard"), key, digest), F.lit(shards)).alias("shard")

    rows = docs.select(shard(F.col(key), F.xxhash64(text)),
                       F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"),
                       mark.cast("string").alias("cluster"))
    kind = docs.schema[key].dataType

    def pack(group: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("cluster", "ascending")]).combine_chunks()
        pieces, keys = [], table["key"]
        for i, value in enumerate(table["text"]):
            raw = (value.as_py() or "").encode("utf-8", "replace")
            data = np.frombuffer(b" " + raw + b" ", dtype=np.uint8)
            starts, ends = word_spans(SPACE[data])
            for k, first in enumerate(range(0, max(1, len(starts)), capacity)):
                last = min(first + capacity, len(starts))
                own = raw[starts[first] - 1:ends[last - 1] - 1] if last else b""
                pieces.append((i, k, first, last - first, own.decode("utf-8")))
        filled = [p for p in pieces if p[3]]
        cluster_of, source_of = table["cluster"].to_pylist(), table["source"].to_pylist()
        bins = dict(zip((p[:2] for p in filled), best_fit(
            [p[3] for p in filled], [cluster_of[p[0]] for p in filled], [source_of[p[0]] for p in filled],
            capacity, max_per_source)))
        where = [bins.get(p[:2]) for p in pieces]
        columns = [[p[1] for p in pieces], [p[2] for p in pieces], [p[3] for p in pieces],
                   [w and f"{group[0].as_py()}-{w[0]}" for w in where], [w and w[1] for w in where],
                   [p[4] for p in pieces]]
        return pa.table([keys.take(pa.array([p[0] for p in pieces])),
                         *(pa.array(c, t) for c, (_, t) in zip(columns, _FIELDS))],
                        names=["key", *(n for n, _ in _FIELDS)])

    def pack_apart(group: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        # Equal texts are in one group, so the hash of the text, which is the mark so far, leads to it.
        group_of = dict(zip(marks["digest"].to_pylist(), marks["root"].to_pylist()))
        own = pa.array([group_of[d] for d in table["cluster"].to_pylist()], pa.string())
        return pack(group, table.set_column(table.schema.get_field_index("cluster"), "cluster", own))

    fields = (f"key {kind.simpleString()}, piece int, first_word bigint, words bigint, sequence_id string, "
              "position bigint, text string")
    if groups is None:
        packed = rows.groupBy("shard").applyInArrow(pack, fields)
    else:  # the groups are dealt like the documents, so the texts are shuffled only once
        marks = groups.select(shard(F.col("doc"), F.col("digest")), F.col("digest").cast("string").alias("digest"),
                              F.col("root").cast("string").alias("root"))
        packed = rows.groupBy("shard").cogroup(marks.groupBy("shard")).applyInArrow(pack_apart, fields)
    return packed.withColumnRenamed("key", key)
