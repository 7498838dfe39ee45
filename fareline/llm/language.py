"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as Unicode letters in lower case; everything else separates
words.  The n-grams of a word (two and three characters, the first ones with
the space before it) are hashed into a fixed number of buckets.  The model is one
matrix of log probabilities, buckets by languages, which is broadcast; a batch
is scored by adding the matrix rows of the n-grams that its texts contain.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.sampling import balanced_rows
from fareline.llm.text_batches import Piece, piece_groups

BUCKETS = 1 << 15
#: Labelled documents of each language that the model is fitted on, at most (about).
ROWS_PER_LANGUAGE = 2000
#: N-grams that count as independent evidence, so that long texts don't all score exactly one.
EVIDENCE = 60
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray


#: Added to the code points of combining marks, which belong to words but make no word by themselves.
_MARK = np.uint32(1 << 31)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, the code point of each combining mark plus ``_MARK``, a space for all else."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
        elif code > 0x2FF and unicodedata.category(char)[0] == "M":
            table[code] = _MARK + code
    return table


def _characters(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the piece's UTF-8 bytes, and the text boundaries among them."""
    data = np.concatenate([piece.data, np.zeros(3, dtype=np.uint8)])
    at = np.flatnonzero((piece.data & 0xC0) != 0x80)
    codes = data[at].astype(np.uint32)
    for low, high, mask, extra in ((0xC0, 0xE0, 0x1F, 1), (0xE0, 0xF0, 0x0F, 2), (0xF0, 0x100, 0x07, 3)):
        hit = np.flatnonzero((codes >= low) & (codes < high)) if extra == 1 else np.flatnonzero(
            (data[at] >= low) & (data[at] < high))
        value = data[at[hit]].astype(np.uint32) & mask
        for k in range(1, extra + 1):
            value = value << 6 | (data[at[hit] + k] & 0x3F)
        codes[hit] = value
    return np.minimum(codes, 0x10FFFF), np.searchsorted(at, piece.bounds)


def ngram_buckets(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every n-gram, the index of the text that it is in, and whether each text has a letter."""
    codes, bounds = _characters(piece)
    folded = _letters()[codes]
    has_letter = np.logical_or.reduceat((folded != 32) & (folded < _MARK), bounds[:-1])
    # The first character, a space, is in no text: owner[i] has character i + 1, which is never the space before a word.
    owner = np.repeat(np.arange(len(piece.rows)), np.diff(bounds))
    first, second = folded[:-1], folded[1:]
    pairs = np.flatnonzero(second != 32)
    triples = pairs[:-1][(pairs[1:] == pairs[:-1] + 1)] if len(pairs) else pairs
    with np.errstate(over="ignore"):
        two = first[pairs] * np.uint32(0x9E3779B1) + second[pairs] * np.uint32(0x85EBCA77)
        three = (first[triples] * np.uint32(0xC2B2AE3D) + second[triples] * np.uint32(0x27D4EB2F)
                 + folded[triples + 2] * np.uint32(0x165667B1))
        hashes = np.concatenate([two, three])
        hashes = (hashes ^ hashes >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    return (hashes >> np.uint32(32 - 15)).astype(np.int64), owner[np.concatenate([pairs, triples])], has_letter


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                       rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Count n-grams by language on the executors; only one number per bucket and language returns."""
    sample = balanced_rows(labelled.select(key, text, language), key, language, rows_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for group in piece_groups(batch.column(1)):
                for piece in group:
                    buckets, owner, _ = ngram_buckets(piece)
                    own = names[piece.rows]
                    for name in set(own):
                        found = np.bincount(buckets[(own == name)[owner]], minlength=BUCKETS)
                        counts[name] = counts.get(name, 0) + found
        for name, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(found[used])],
                names=["language", "bucket", "n"])

    rows = sample.select(language, text).mapInArrow(count, "language string, bucket int, n bigint").groupBy(
        "language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["language"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[rows["bucket"], np.searchsorted(np.array(languages, dtype=object), rows["language"].to_numpy(dtype=object))
           if languages else []] = rows["n"]
    counts += 0.5
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def score_languages(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language (-1: no letter) and its probability, for each text."""
    size = len(model.languages)
    total, grams = np.zeros((len(column), size)), np.zeros(len(column))
    lettered = np.zeros(len(column), dtype=bool)
    for group in piece_groups(column):
        for piece in group:
            buckets, owner, has_letter = ngram_buckets(piece)
            lettered[piece.rows] |= has_letter
            for k in range(size):
                total[piece.rows, k] += np.bincount(owner, model.log_probability[buckets, k], len(piece.rows))
            grams[piece.rows] += np.bincount(owner, minlength=len(piece.rows))
    if not size:
        return np.full(len(column), -1), np.zeros(len(column))
    some = np.maximum(grams, 1)
    relative = (total - total.max(axis=1, keepdims=True)) * (np.minimum(some, EVIDENCE) / some)[:, None]
    best = np.where(lettered, total.argmax(axis=1), -1)
    return best, np.where(lettered, 1 / np.exp(relative).sum(axis=1), 0.0)


def language_of(model: LanguageModel, docs: DataFrame, text: str = "text") -> Column:
    """Struct column ``lang_pred``, ``score`` for the texts of ``docs``.

    ``lang_pred`` is ``und`` and ``score`` zero where the text is null or has no
    letter, or where the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        best, score = score_languages(shared.value, texts)
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)],
                                          names=["lang_pred", "score"])

    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(F.col(text))
