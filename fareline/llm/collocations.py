"""Collocations: phrases whose words occur together far more often than apart.

A phrase that occurs a times and is cut into parts that occur l and r times scores
a*a / (l*r) at the cut where that is lowest.  Most phrases are rare, so phrases
are grown instead of counting all of them: every phrase of three words begins with
a pair, which occurs at least as often, and r is never below a, so the counts of
the pair alone bound the score.  Only the most promising pairs are grown.  If
their phrases settle the best scores of every language, no other pair can matter;
otherwise the frontier moves on.

Tasks learn which phrases to count from bitmaps of hashed phrases.  These have a
fixed size.  A wrong hit in one costs a needless count and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.text_batches import LOWER, byte_view, word_spans
from fareline.session import materialize

#: Scores are whole numbers: the ratio times this.
SCORE_UNIT = 1_000_000
#: A phrase is dropped if a longer one around it occurs at least this often, in percent of its own count.
CONTAINED_PERCENT = 50
#: Pairs grown at first, as a multiple of the phrases wanted, and by how much the frontier then moves on.
FIRST_FRONTIER, NEXT_FRONTIER = 4, 8
#: Text that is counted at once, and bits of a bitmap (as a power of two) and of each of its rows.
SLICE_BYTES, BITMAP_POWER, ROW_BITS = 2 << 20, 25, 1 << 15

#: Class of every byte: 1 separates words, 2 also ends a run of words.
BREAKS = np.zeros(256, dtype=np.uint8)
BREAKS[[32, 9]] = 1
BREAKS[[*b".,;:!?", *range(10, 14)]] = 2


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of about ``SLICE_BYTES`` as one byte array, the place where each starts, and its row.

    A longer text is cut where a run of words ends anyway.
    """
    view, offsets = byte_view(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        parts, rows = [view[offsets[i]:offsets[i + 1]] for i in range(first, last)], np.arange(first, last)
        while parts:
            rest = []
            if len(parts) == 1 and len(parts[0]) > SLICE_BYTES:
                at, end = SLICE_BYTES, len(parts[0])
                while at < end:
                    found = np.flatnonzero(BREAKS[np.frombuffer(parts[0][at:at + SLICE_BYTES], dtype=np.uint8)] == 2)
                    if len(found):
                        parts, rest = [parts[0][:at + int(found[0])]], [parts[0][at + int(found[0]):]]
                        break
                    at += SLICE_BYTES
            data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", dtype=np.uint8)
            yield LOWER[data], np.cumsum([1, *(len(p) + 1 for p in parts)])[:-1], rows
            parts = rest
        first = last


def _turn(hashes):
    """Rotate 64-bit hashes by seven bits."""
    return hashes << np.uint64(7) | hashes >> np.uint64(57)


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))


def phrase_hash(language: Column, phrase: Column) -> Column:
    """The hash by which tasks look a phrase up: a rotation and an exclusive or for each word."""
    turned = lambda h: F.shiftleft(h, 7).bitwiseOR(F.shiftrightunsigned(h, 57))
    return F.aggregate(F.split(phrase, " "), F.xxhash64(language), lambda h, word: turned(h).bitwiseXOR(F.xxhash64(word)))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Bytes of the bitmap of ``language`` and ``phrase``, of fixed size whatever their number."""
    place = F.shiftrightunsigned(phrase_hash(F.col("language"), F.col("phrase")), 64 - BITMAP_POWER)
    rows = phrases.select(F.shiftrightunsigned(place, ROW_BITS.bit_length() - 1).alias("row"), (place % ROW_BITS).alias("bit")).groupBy(
        "row").agg(F.call_function("bitmap_construct_agg", F.col("bit")).alias("bits")).toArrow()
    bits = np.zeros(((1 << BITMAP_POWER) // ROW_BITS, ROW_BITS // 8), dtype=np.uint8)
    for row, own in zip(rows["row"].to_pylist(), rows["bits"].to_pylist()):
        bits[row] = np.frombuffer(own, dtype=np.uint8)
    return bits.ravel()


def _listed(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITMAP_POWER)
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _count(docs: DataFrame, size: int, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """``language``, ``phrase`` and ``a``, its number of occurrences, for phrases of ``size`` words.

    ``wanted`` decides by the hashes of a phrase without its last and without its first
    word.  Single words come with the total of each language, under a null phrase.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            own_name, names = np.asarray(names.indices), names.dictionary
            name_hash = _hashes(names)
            for data, bounds, rows in _slices(batch.column(1)):
                kind = BREAKS[data]
                starts, ends = word_spans(kind > 0)
                if not len(starts):
                    continue
                # Words and what is between them alternate; every second entry is a word.
                edges = np.stack([starts, ends], axis=1).ravel().astype(np.int32)
                words = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).take(
                    pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
                code, words = np.asarray(words.indices).astype(np.int64), words.dictionary
                name = own_name[rows][np.searchsorted(bounds, starts, side="right") - 1].astype(np.int64)
                if size == 1:
                    keys, found = np.unique(name * len(words) + code, return_counts=True)
                    total = np.bincount(name, minlength=len(names))
                    used = np.flatnonzero(total)
                    yield _rows(names.take(pa.array(used)), pa.nulls(len(used), pa.string()), total[used])
                    yield _rows(names.take(pa.array(keys // len(words))), words.take(pa.array(keys % len(words))), found)
                    continue
                run = np.searchsorted(np.flatnonzero(kind == 2), starts)
                at = np.flatnonzero(run[size - 1:] == run[:len(run) - size + 1])
                hashes = _hashes(words)
                head, tail = (_turn(name_hash[name[at]]) ^ hashes[code[at + i]] for i in (0, 1))
                for i in range(1, size - 1):
                    head, tail = _turn(head) ^ hashes[code[at + i]], _turn(tail) ^ hashes[code[at + i + 1]]
                at = at[wanted(head, tail)]
                keys = name[at] * len(words) + code[at]
                for i in range(1, size):
                    # Numbering the keys anew keeps them small, however many words there are.
                    if i > 1:
                        heads, keys = np.unique(keys, return_inverse=True)
                    keys = keys * len(words) + code[at + i]
                _, first, found = np.unique(keys, return_index=True, return_counts=True)
                first = at[first]
                phrases = pc.binary_join_element_wise(*(words.take(pa.array(code[first + i])) for i in range(size)), " ")
                yield _rows(names.take(pa.array(name[first])), phrases, found)

    def _rows(language: pa.Array, phrase: pa.Array, found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([language, phrase, pa.array(found.astype(np.int64))], ["language", "phrase", "a"])

    return docs.mapInArrow(count, "language string, phrase string, a bigint").groupBy("language", "phrase").agg(F.sum("a").alias("a"))


def _scored(phrases: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of each phrase's weakest cut; of equal ones the first counts."""
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(size - 1)))).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.lit(size)), " ").alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("language", F.col("phrase").alias(part), F.col("a").alias(name)), ["language", part])
    # In decimals, because products may pass 64 bits.
    score = F.expr(f"(cast(a as decimal(38,0)) * a * {SCORE_UNIT}) div (cast(l as decimal(38,0)) * r)")
    return cuts.withColumn("score", score).groupBy("language", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select("language", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def collocations(docs: DataFrame, top: int, min_count: int = 10, text: str = "text", language: str = "lang") -> DataFrame:
    """The ``top`` phrases of two and three words of each language, by score.

    Words are separated by spaces and tabs and compared with A-Z in lower case; no
    phrase goes across punctuation or a line end.  Phrases occur at least ``min_count``
    times.  One that lies within a longer such phrase is dropped if that one occurs at
    least half as often.  Returns ``lang``, ``rank`` from 1, ``phrase``, its count ``a``,
    those of its parts ``l`` and ``r``, the language's number of words ``n``, and
    ``score``; ties go to the more frequent phrase, then to the first in byte order.

    Null texts are empty and a null language is ``und``.  Repeated rows count each time.
    """
    docs = docs.select(F.coalesce(F.col(language), F.lit("und")).alias("language"), F.col(text).alias("text"))
    frequent = F.col("phrase").isNull() | (F.col("a") >= min_count)
    single = materialize(_count(docs, 1).where(frequent), "single-words")
    totals, words = single.where("phrase is null"), single.where("phrase is not null")
    known = _bitmap(words)
    pairs = _count(docs, 2, lambda head, tail: _listed(known, head) & _listed(known, tail)).where(frequent)
    pairs = materialize(_scored(materialize(pairs, "pairs"), words, 2), "scored-pairs")
    counts = words.select("language", "phrase", "a").unionAll(pairs.select("language", "phrase", "a"))
    known = _bitmap(pairs)

    by_score = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = lambda rows, n: rows.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= n)
    frontier = FIRST_FRONTIER * top
    while True:
        # Everything that scores at least ``least`` is found in this round; -1 stands for everything.
        least = best(pairs, frontier).groupBy("language").agg(
            F.when(F.count("*") < frontier, -1).otherwise(F.min("score")).alias("least"))
        least = materialize(least, "least-scores")
        open_pairs = pairs.join(least, "language")
        high = open_pairs.where("score >= least")
        bound = F.expr(f"(cast(a as decimal(38,0)) * {SCORE_UNIT}) div l")
        grown, contained = _bitmap(open_pairs.where(bound >= F.col("least"))), _bitmap(high)
        triples = _count(docs, 3, lambda head, tail: _listed(known, head) & _listed(known, tail) & (
            _listed(grown, head) | _listed(contained, head) | _listed(contained, tail))).where(frequent)
        triples = materialize(_scored(materialize(triples, "triples"), counts, 3), "scored-triples")

        words_of = F.split("phrase", " ")
        within = triples.select("language", "a", F.explode(F.array(*[
            F.array_join(F.slice(words_of, i, 2), " ") for i in (1, 2)])).alias("phrase")).groupBy("language", "phrase").agg(
            F.max("a").alias("longer"))
        free = high.join(within, ["language", "phrase"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a")))
        columns = ["language", "phrase", "a", "l", "r", "score"]
        found = free.select(columns).unionAll(triples.join(least, "language").where("score >= least").select(columns))
        found = materialize(best(found, top), "collocations")
        unsettled = least.where("least >= 0").join(found.groupBy("language").agg(F.count("*").alias("found")), "language", "left")
        if not unsettled.where(F.coalesce("found", F.lit(0)) < top).limit(1).count():
            break
        frontier *= NEXT_FRONTIER
    return found.join(totals.select("language", F.col("a").alias("n")), "language").select(
        F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
