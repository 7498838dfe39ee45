"""URL filtering by a list of hosts and path prefixes, through a blocked Bloom filter.

A list entry fits its host and all subdomains if the URL's path starts with the
entry's path, so a URL can match any pair of a host suffix and a path prefix.
Those pairs are looked up in a blocked Bloom filter of the list: a table with
one row of 256 bits per block, joined by block number.  Nearly all pairs that
are not listed end there.  The remaining possible hits meet the list itself in
an exact hash join, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a block (four words of 64), and list entries for which a block is meant.
WORDS, ENTRIES_PER_BLOCK = 4, 16
#: Most blocks of a filter: 40 bytes each, so that a filter stays under 12 MB and can be broadcast.
MAX_BLOCKS = 1 << 18
#: Longest list that is broadcast; a longer one is shuffled to the possible hits.
MAX_BROADCAST_ENTRIES = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def canonical_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def canonical_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a null or a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _marked(entries: DataFrame, blocks: int) -> DataFrame:
    """Add the block number and the four bits that stand for ``list_host`` and ``list_path``."""
    bits = F.xxhash64(F.lit("bits"), "list_host", "list_path")
    return entries.withColumns({
        "block": F.pmod(F.xxhash64("list_host", "list_path"), F.lit(blocks)),
        **{f"bit{k}": F.call_function("shiftleft", F.lit(1).cast("long"),
                                      F.shiftright(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int"))
           for k in range(WORDS)}})


def judge_urls(pages: DataFrame, listed: DataFrame, key: str = "page_id", url: str = "url",
               unlisted: str = "allow") -> DataFrame:
    """Verdict on every URL: that of the longest list entry that fits it, else ``unlisted``.

    ``listed`` has the columns ``host`` (lower case), ``path`` (with its leading
    slash) and ``verdict``; of repeated entries, the smallest verdict holds.
    Returns ``key``, ``host``, ``path``, ``rule`` (host and path of the entry,
    or null) and ``verdict``, one row for each row of ``pages``.  URLs that are
    null or without ``://`` have an empty host and path and match nothing.
    """
    entries = listed.where("host is not null and path is not null").groupBy(
        F.col("host").alias("list_host"), F.col("path").alias("list_path")).agg(F.min("verdict").alias("list_verdict"))
    shape = entries.agg(F.count("*").alias("entries"), F.max(F.size(F.split("list_host", "[.]"))).alias("labels"),
                        F.collect_set(F.length("list_path")).alias("lengths")).first()
    parsed = pages.select(F.col(key).alias("key"), canonical_host(F.col(url)).alias("host"),
                          canonical_path(F.col(url)).alias("path"))
    if not shape["entries"]:
        return parsed.select(F.col("key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"),
                             F.lit(unlisted).alias("verdict"))
    blocks = min(MAX_BLOCKS, -(-shape["entries"] // ENTRIES_PER_BLOCK))
    bloom = _marked(entries, blocks).groupBy("block").agg(*[F.bit_or(f"bit{k}").alias(f"word{k}") for k in range(WORDS)])

    labels = F.split("host", "[.]")
    first = F.greatest(F.lit(1), F.size(labels) - F.lit(shape["labels"] - 1))
    suffixes = F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter(F.array(*[F.lit(n) for n in sorted(shape["lengths"])]),
                                    lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    pairs = parsed.where("host <> ''").distinct().withColumn("list_host", F.explode(suffixes)).withColumn(
        "list_path", F.explode(prefixes))
    possible = _marked(pairs, blocks).join(F.broadcast(bloom), "block")
    for k in range(WORDS):
        possible = possible.where(F.col(f"word{k}").bitwiseAND(F.col(f"bit{k}")) != 0)
    exact = F.broadcast(entries) if shape["entries"] <= MAX_BROADCAST_ENTRIES else entries.hint("shuffle_hash")
    rule = F.concat("list_host", "list_path")
    best = possible.join(exact, ["list_host", "list_path"]).groupBy(
        F.col("key").alias("best_key"), F.col("host").alias("best_host"), F.col("path").alias("best_path")).agg(
        F.max(F.struct(F.length(rule), F.length("list_host"), rule.alias("rule"), "list_verdict")).alias("best"))
    same = F.col("key").eqNullSafe(F.col("best_key")) & (F.col("host") == F.col("best_host")) & (
        F.col("path") == F.col("best_path"))
    return parsed.join(best, same, "left").select(
        F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.list_verdict", F.lit(unlisted)).alias("verdict"))
