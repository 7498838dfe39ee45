"""Mixing sources to target weights with a low-discrepancy schedule.

Every source gets a target: its share of all words by weight, at most a few
times its own size.  The mix is a row of slots of equally many words.  Slot i
takes the fractional part of i times the golden ratio, looks up which source's
stretch of the cumulative targets that point falls in, and so gives each source
its share in every stretch of the mix, not only at the end.  Slots are ranked
within their source.  The documents of a source, in shuffled order and repeated
as often as the target needs, are cut into blocks of the slots' size, and block
number r is joined to the source's slot of rank r.

All of it is DataFrame operations.  Running sums and ranks are taken in two
steps, within buckets of a source and over the buckets' totals, so a source with
a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.session import materialize

#: Weights of the sources in order of their names, repeating; words of a slot; most uses of a document.
WEIGHTS, SLOT_WORDS, MAX_REPEATS = (5.0, 2.0, 1.0), 256, 3
GOLDEN = 0.6180339887498949
_CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; zero for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def row_draw(key: Column, text: Column) -> Column:
    """Number that shuffles the documents; it tells rows apart that share a key but not the text."""
    return F.xxhash64(F.lit("mix"), key, text)


def running_total(rows: DataFrame, group: str, bucket: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group, by bucket and order."""
    totals = rows.groupBy(group, bucket).agg(F.sum(value).alias("_total"))
    before = F.sum("_total").over(Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select(group, bucket, F.coalesce(before, F.lit(0)).alias("_start"))
    within = F.sum(value).over(Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return rows.join(starts, [group, bucket]).withColumn(
        out, F.col("_start") + F.coalesce(within, F.lit(0))).drop("_start")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """Targets of the sources of ``sizes`` (``source``, ``size``), which together take all words.

    Sources are numbered by the code points of their names, a null last, and get
    the weights in turn.  A source stops at ``most`` times its size, and what it
    leaves is shared by the others by weight.  In order of capacity per unit of
    weight, the sources that stop come first, so one pass over running sums
    finds them.  This sees one row per source.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select("source", "source_size", number.alias("number"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size").cast("double") * most)
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    sources = sources.withColumn("full", F.col("most") <= level * F.col("weight"))
    shared = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    free = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(shared * F.col("weight") / F.when(free > 0, free))
    return sources.select("source", "number", "source_size", target.alias("target"))


def schedule(targets: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """``slot``, ``number`` (of its source) and ``rank`` within the source, for all slots of the mix.

    Should a source get a slot or two less than its target needs, the missing
    ones close the mix.
    """
    stretch = F.sum("target").over(Window.orderBy("number"))
    total = F.sum("target").over(Window.partitionBy())
    sources = materialize(targets.where("target > 0").select(
        "number", F.ceil(F.round("target") / slot_words).alias("slots"),
        ((stretch - F.col("target")) / total).alias("low"), (stretch / total).alias("high")), "mix-sources")
    count = sources.agg(F.sum("slots")).first()[0] or 0
    last = sources.agg(F.max("number")).first()[0]
    point = F.expr(f"(id + 0.5D) * {GOLDEN}D")
    slots = sources.sparkSession.range(count).withColumn("point", point - F.floor(point)).withColumn(
        "cell", F.floor(F.col("point") * _CELLS).cast("int"))
    cells = sources.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS).cast("int"), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)).cast("int"))))
    here = (F.col("point") >= F.col("low")) & ((F.col("point") < F.col("high")) | (F.col("number") == F.lit(last)))
    chunk = max(1024, int(count ** 0.5))
    drawn = slots.join(cells, "cell").where(here).select(
        F.col("id").alias("slot"), "number", F.floor(F.col("id") / chunk).alias("chunk"), F.lit(1).alias("one"))
    ranked = materialize(running_total(drawn, "number", "chunk", ["slot"], "one", "rank").select(
        "slot", "number", "rank"), "mix-slots")
    got = ranked.groupBy("number").agg(F.count("*").alias("got"))
    closing = sources.join(got, "number", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < slots").select(
        "number", F.explode(F.sequence("got", F.col("slots") - 1)).alias("rank"))
    return ranked.unionByName(closing.withColumn("slot", F.lit(count) + F.col("rank")))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, slot_words: int = SLOT_WORDS,
                most: int = MAX_REPEATS) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents with what the mix takes of them.

    The mix has a row for each part of a document in a slot: ``slot``,
    ``source``, ``key``, ``repeat`` (from 0), ``first_word`` and ``words``.  The
    documents have ``key``, ``draw`` (see ``row_draw``), ``size`` (words),
    ``source``, ``source_size``, ``target`` and ``taken``, one row for each row
    of ``docs``.  Documents without words are never taken; a null source is a
    source of its own, and null or repeated keys do no harm.  The result depends
    on the rows only, not on their order or partitions.
    """
    sized = materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                    word_count(F.col(text)).alias("size"), row_draw(F.col(key), F.col(text)).alias("draw")), "mix-sizes")
    targets = materialize(source_targets(sized, weights, most), "mix-targets")
    buckets = max(1, int(sized.count() ** 0.5))
    numbered = sized.join(targets, sized.source.eqNullSafe(targets.source)).select(
        sized["*"], "number", "source_size", "target").withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    placed = materialize(running_total(numbered, "number", "bucket", ["draw", "key", "size"], "size", "start"), "mix-order")
    # The source's documents follow each other `most` times; the mix takes the first `target` words of that.
    used = placed.where("size > 0").withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).withColumn(
        "low", F.col("repeat") * F.col("source_size") + F.col("start")).withColumn(
        "high", F.least(F.col("low") + F.col("size"), F.round("target").cast("long"))).where("low < high")
    blocks = used.withColumn("rank", F.explode(F.sequence(F.floor(F.col("low") / slot_words),
                                                          F.floor((F.col("high") - 1) / slot_words))))
    first, end = F.greatest("low", F.col("rank") * slot_words), F.least("high", (F.col("rank") + 1) * slot_words)
    mix = materialize(
        blocks.select("number", "source", "key", "repeat", "start", "rank", (first - F.col("low")).alias("first_word"),
                      (end - first).alias("words")).join(schedule(targets, slot_words), ["number", "rank"]), "mix-blocks")
    taken = mix.groupBy("number", "start").agg(F.sum("words").alias("words"))
    amounts = placed.join(taken, (placed.number == taken.number) & (
        placed.start == taken.start) & (placed["size"] > 0), "left").select(
        F.col("key").alias(key), "draw", "size", "source", "source_size", "target", F.coalesce("words", F.lit(0)).cast("long").alias("taken"))
    return mix.select("slot", "source", F.col("key").alias(key), "repeat", "first_word", "words"), amounts


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    One document of each source may be taken in part; it stays whole.  Rows with
    the same key and text all come as often as the one of them that is taken most.
    """
    amounts = mix_sources(docs, key, text, source)[1].where("taken > 0").groupBy(F.col(key).alias("taken_key"), "draw").agg(
        F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(key).alias("key"),
                       row_draw(F.col(key), F.col(text)).alias("own_draw"))
    used = rows.join(amounts, F.col("key").eqNullSafe(F.col("taken_key")) & (F.col("own_draw") == F.col("draw")))
    return used.select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")
