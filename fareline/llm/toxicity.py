"""Toxicity with noisy-channel deobfuscation.

Writers hide abusive words by swapping letters for look-alike digits and signs,
by spacing letters out, and by repeating them.  Such spots are found first; each
spans a small lattice of readings, from which a Viterbi search picks the
likeliest under a character trigram model of the whole corpus:

    observed  i d 1 0 0 0 t      readings  i|- d|- i|l|- o|- ... t
    restored  idiot

All words, as written and as restored, are then looked up in a list of terms
(whole words and word stems) that occur far more often in documents marked toxic,
and so are neighbouring fragments put together (``id iot``).  A logistic curve over
the number and share of such terms gives the score.  Plain words have a single
reading and need no search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.sampling import training_texts
from fareline.llm.text_batches import LOWER, SPACE, Piece, SpanHasher, piece_groups, word_spans

#: Labelled documents of each class that the terms are learned from, at most (about).
ROWS_PER_CLASS = 2000
#: A term must be in this share of the toxic documents (and in so many), and this many times likelier there.
TERM_SHARE, MIN_TERM_ROWS, TERM_RATIO = 0.005, 4, 20.0
STEM_BYTES = (4, 5, 6)
#: Longest term that is looked for in fragments.
SPLIT_BYTES = 24

#: Letters that a sign can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Characters written between the letters of a spaced-out word.
SEPARATORS = " .-_*"
#: Log probabilities with which the channel swaps a letter, doubles it, writes it a third time or more, or
#: puts a separator after it, and with which a separator between single letters is a real word break.
SWAP, DOUBLE, REPEAT, SPACED, BREAK = -1.0, -3.5, -1.0, -0.5, -4.0

_SYMBOLS = 28  # 0: word boundary, 1-26: letters, 27: letters outside a-z
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[97:123], _SYMBOL[128:] = np.arange(1, 27), 27
_LETTER = _SYMBOL > 0
_SWAPPED = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES])
_BETWEEN = np.isin(np.arange(256), [ord(c) for c in SEPARATORS])
#: No word has so many equal letters in a row; the rest of them adds nothing to a reading.
_LONG_REPEAT = re.compile(r"(.)\1{8,}", re.DOTALL)


@dataclass
class ToxicityModel:
    characters: np.ndarray
    terms: np.ndarray
    curve: np.ndarray


def fit_characters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each character after the two before it, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS ** 3, dtype=np.int64)
        for batch in batches:
            for group in piece_groups(batch.column(0)):
                for piece in group:
                    # Later bytes of a multi-byte letter are not counted again; a boundary is counted once.
                    first = (piece.data & 0xC0) != 0x80
                    codes = _SYMBOL[LOWER[piece.data[first]]]
                    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
                    codes = np.concatenate([[0], codes])
                    total += np.bincount((codes[:-2] * _SYMBOLS + codes[1:-1]) * _SYMBOLS + codes[2:],
                                         minlength=_SYMBOLS ** 3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["gram", "n"])

    rows = docs.select(text).mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(_SYMBOLS ** 3, 0.1)
    counts[rows["gram"]] += rows["n"]
    counts = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(observed: str, characters: list) -> str:
    """The likeliest plain reading of an obfuscated passage (lower case), by Viterbi search.

    A state is the last two characters read; words may be joined or kept apart,
    and a look-alike sign may also be just a sign between words.
    """
    beam, before, out = {(0, 0): (0.0, None)}, "", []
    for at, char in enumerate(observed + " ", 1):
        plain = _SYMBOL[ord(char)] if ord(char) < 128 else 27
        arcs = []  # symbol read (None: nothing), its text, log probability in the channel
        if plain or char in LOOKALIKES:
            arcs = [(int(plain), char, 0.0)] if plain else [
                *((ord(c) - 96, c, SWAP) for c in LOOKALIKES[char]), (0, " ", BREAK)]
            if before.endswith(char):
                arcs.append((None, "", REPEAT if before == 2 * char else DOUBLE))
        else:
            arcs = [(0, " ", BREAK), (None, "", SPACED)] if char in SEPARATORS else [(0, " ", 0.0)]
        reached: dict = {}
        for (a, b), (score, path) in beam.items():
            for symbol, text, cost in arcs:
                if symbol is None or symbol == b == 0:  # a word ends only once
                    state, value = (a, b), score + cost
                else:
                    state, value = (b, symbol), score + cost + characters[a][b][symbol]
                if state not in reached or reached[state][0] < value:
                    reached[state] = (value, [path, text] if text else path)
        beam, before = reached, before[-1:] + char
        if at % 256 == 0:
            # A state changes at most three later factors, so one this far behind can no longer win.
            least = max(score for score, _ in beam.values()) - 100
            beam = {state: end for state, end in beam.items() if end[0] >= least}
            _settle([path for _, path in beam.values()], out)
    path, rest = max(((value + characters[a][b][0] * (b > 0), path) for (a, b), (value, path) in beam.items()),
                     key=lambda end: end[0])[1], []
    while path:
        path, text = path
        rest.append(text)
    return "".join(out + rest[::-1]).strip()


def _settle(paths: list, out: list[str]) -> None:
    """Move the beginning that all paths share to ``out``, so that a long search needs little memory."""
    chain, node = [], paths[0]
    while node:
        chain.append(node)
        node = node[0]
    depth, shared = {id(node): i for i, node in enumerate(chain)}, 0
    for node in paths[1:]:
        while node and id(node) not in depth:
            node = node[0]
        shared = max(shared, depth[id(node)] if node else len(chain))
    if shared < len(chain):
        out.extend(text for _, text in reversed(chain[shared:]))
        chain[shared][:] = None, ""


def _in_words(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each word holds a marked byte; white space is never marked."""
    return np.logical_or.reduceat(marks, starts)


def _doubled(data: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Marks repeated letters whose shorter reading may be the likelier one.

    A single doubled letter has two readings, which differ in three factors, so they are
    compared here.  Longer repeats and doubled letters in a row are left to the search.
    """
    odd = np.zeros(len(data), dtype=bool)
    same = np.zeros(len(data), dtype=bool)
    same[1:] = (data[1:] == data[:-1]) & _LETTER[data[1:]] & (data[1:] < 128)
    at = np.flatnonzero(same)  # never the first two bytes or the last one: a space is in front and behind
    x, y, z = _SYMBOL[data[at - 2]], _SYMBOL[data[at]], _SYMBOL[data[at + 1]]
    shorter = characters[x, y, z] + DOUBLE > characters[x, y, y] + characters[y, y, z]
    odd[at] = shorter | same[at - 1] | same[at - 2]
    return odd


def hidden_spans(data: np.ndarray, bounds: np.ndarray, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of lower-cased texts that may hide a word: swapped, repeated or spaced-out letters.

    These are all words with a letter and a sign that can stand for one, all words made of such signs
    (but not of digits alone), repeated letters, and single letters in a row.  Words that are
    only split are found by ``_Terms.split``.
    """
    starts, ends = word_spans(SPACE[data])
    if not len(starts):
        return starts, ends
    letter, swapped, between = _LETTER[data], _SWAPPED[data], _BETWEEN[data] & ~SPACE[data]
    odd = _doubled(data, characters)
    if len(data) > 4:
        odd[4:] |= letter[4:] & between[3:-1] & letter[2:-2] & between[1:-3] & letter[:-4]
    digit = (data >= 48) & (data < 58)
    hidden = _in_words(odd, starts) | (_in_words(swapped, starts) & _in_words(letter | (swapped & ~digit), starts)
                                       & (ends - starts > 1))
    single = (ends - starts == 1) & (letter | swapped)[starts]
    # Single letters in a row are one passage, however wide the gaps, but never across two texts.
    text = np.searchsorted(bounds, starts, side="right")
    near = single[1:] & single[:-1] & (text[1:] == text[:-1])
    edge = np.flatnonzero(np.diff(np.concatenate([[0], near.astype(np.int8), [0]])))
    first, last = edge[0::2], edge[1::2]
    long_run = last - first >= 2
    first, last = first[long_run], last[long_run]
    covered = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(covered, first, 1)
    np.add.at(covered, last + 1, -1)
    alone = hidden & (np.cumsum(covered)[:-1] == 0)
    starts, ends = np.concatenate([starts[alone], starts[first]]), np.concatenate([ends[alone], ends[last]])
    order = np.argsort(starts)
    return starts[order], ends[order]


class _Restorer:
    """Restores passages and remembers them, as most come back again and again."""

    def __init__(self, characters: np.ndarray):
        self.characters, table = characters, characters.tolist()

        def run(observed: bytes) -> bytes:
            # No reading is longer than what was written, so it fits in the same place.
            text = restore(_LONG_REPEAT.sub(r"\1" * 8, observed.decode("utf-8", "surrogateescape")), table)
            return text.encode("utf-8", "surrogateescape").ljust(len(observed))

        self._restore = lru_cache(maxsize=200_000)(run)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The lower-cased texts with the given passages restored in place."""
        raw = data.tobytes()
        out = bytearray(raw)
        for a, b in zip(starts.tolist(), ends.tolist()):
            out[a:b] = (self._restore if b - a <= 256 else self._restore.__wrapped__)(raw[a:b])
        return np.frombuffer(out, dtype=np.uint8)


def _term_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word (run of letters), the hashes of its stems and of the whole word."""
    hasher, sizes = SpanHasher(data), ends - starts
    stems = [np.where(sizes > k, hasher(starts, np.minimum(starts + k, ends)) ^ np.uint64(k), 0) for k in STEM_BYTES]
    return np.stack([*stems, hasher(starts, ends)], axis=1)


def _pieces(column: pa.Array, restorer: _Restorer) -> Iterator[tuple[Piece, Piece, np.ndarray, np.ndarray]]:
    """Lower-cased pieces of the texts as written and as restored, with starts and ends of the restored passages."""
    for group in piece_groups(column):
        for piece in group:
            data = LOWER[piece.data]
            starts, ends = hidden_spans(data, piece.bounds, restorer.characters)
            yield (Piece(piece.rows, data, piece.bounds), Piece(piece.rows, restorer(data, starts, ends), piece.bounds),
                   starts, ends)


class _Terms:
    """Membership of hashes in the list of terms, with a bitmap that answers nearly all misses."""

    def __init__(self, terms: np.ndarray):
        self.terms, self.bitmap = np.sort(terms), np.zeros(1 << 20, dtype=bool)
        self.bitmap[(terms >> np.uint64(44)).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = self.bitmap[(hashes >> np.uint64(44)).astype(np.int64)]
        at = np.nonzero(found)
        if len(self.terms) and len(at[0]):
            own = hashes[at]
            found[at] = self.terms[np.minimum(np.searchsorted(self.terms, own), len(self.terms) - 1)] == own
        return found.any(axis=1)

    def split(self, piece: Piece, starts: np.ndarray, ends: np.ndarray, found: np.ndarray) -> None:
        """Mark in ``found`` the first fragment of every term that is split by white space or separators.

        All rows of neighbouring fragments are looked up, up to the size of a long word.
        """
        letter = _LETTER[piece.data]
        place = np.concatenate([[0], np.cumsum(letter)])
        first_byte, last_byte, hasher = place[starts], place[ends], SpanHasher(piece.data[letter])
        # Fragments belong together if neither another sign nor the end of a text lies between them.
        part = np.cumsum(~letter & ~_BETWEEN[piece.data] & ~SPACE[piece.data])[starts] + piece.owner(starts)
        first, more = np.arange(len(starts)), 0
        while len(first):
            more += 1
            first = first[first + more < len(starts)]
            last = first + more
            first = first[(part[first] == part[last]) & (last_byte[last] - first_byte[first] <= SPLIT_BYTES)]
            hit = first[self(hasher(first_byte[first], last_byte[first + more])[:, None])]
            if len(hit):
                before = np.concatenate([[0], np.cumsum(found)])
                found[hit[before[hit + more + 1] == before[hit]]] = True


def _evidence(column: pa.Array, restorer: _Restorer, terms: _Terms) -> np.ndarray:
    """For each text: logarithms of the number of toxic terms and of their number in a thousand words.

    A passage counts as written or as restored, whichever holds more terms.
    """
    hits, words = np.zeros(len(column)), np.zeros(len(column))
    for written, restored, first, last in _pieces(column, restorer):
        counts = []
        for piece in (written, restored):
            starts, ends = word_spans(~_LETTER[piece.data])
            found = terms(_term_hashes(piece.data, starts, ends))
            terms.split(piece, starts, ends, found)
            at = starts[found]
            if len(first):  # terms of a passage are counted at its start
                passage = np.maximum(np.searchsorted(first, at, side="right") - 1, 0)
                at = np.where((first[passage] <= at) & (at < last[passage]), first[passage], at)
            counts.append(np.bincount(at, minlength=len(piece.data)))
        words += np.bincount(restored.rows[restored.owner(starts)], minlength=len(column))
        best = np.maximum(*counts)
        at = np.flatnonzero(best)
        hits += np.bincount(written.rows[written.owner(at)], weights=best[at], minlength=len(column))
    return np.column_stack([np.log1p(hits), np.log1p(1000 * hits / np.maximum(words, 1))])


def _fit_curve(x: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly regularised."""
    x, weights = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, x.T @ (p - target) + 0.02 * weights)
    return weights


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                       label: str = "toxic", rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Learn characters from all documents, and terms and curve from a bounded labelled sample.

    Terms are counted on the executors, once for each document (near copies
    count once), and only those that pass the thresholds come to the driver.
    At most ``1 / TERM_SHARE`` times the distinct words of a document can pass.
    """
    from fareline.session import materialize

    characters = fit_characters(docs, text)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(characters)
    sample = materialize(training_texts(docs, labels, key, label, text, rows_per_class), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = _Restorer(shared.value)
        for batch in batches:
            toxic = np.array(batch.column(0).to_pylist(), dtype=object) == "1"
            found: dict[bool, list] = {True: [], False: []}
            for piece in (p for both in _pieces(batch.column(1), restorer) for p in both[:2]):
                starts, ends = word_spans(~_LETTER[piece.data])
                hashes = _term_hashes(piece.data, starts, ends)
                owner = np.repeat(piece.rows[piece.owner(starts)], hashes.shape[1])
                pairs = np.unique(np.stack([owner.astype(np.uint64), hashes.ravel()]), axis=1)
                for mark in (True, False):
                    found[mark].append(pairs[:, toxic[pairs[0].astype(np.int64)] == mark])
            for mark, pairs in found.items():
                if pairs:  # a text in several pieces still counts a term once
                    pairs = np.unique(np.concatenate(pairs, axis=1), axis=1)
                    terms, n = np.unique(pairs[1], return_counts=True)
                    none = np.zeros(len(n), dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(terms.view(np.int64)), pa.array(n if mark else none), pa.array(none if mark else n)],
                        names=["term", "toxic", "clean"])

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get("1", 0), sizes.get("0", 0)
    terms = (sample.mapInArrow(count, "term bigint, toxic bigint, clean bigint")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("term") != 0) & (F.col("toxic") >= max(MIN_TERM_ROWS, TERM_SHARE * toxic))
                    & ((F.col("toxic") + 0.5) / (toxic + 1) >= TERM_RATIO * (F.col("clean") + 0.5) / (clean + 1)))
             .select("term").toPandas()["term"].to_numpy(dtype=np.int64).view(np.uint64))
    known = context.broadcast(terms)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, own = _Restorer(shared.value), _Terms(known.value)
        for batch in batches:
            evidence = _evidence(batch.column(1), restorer, own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(evidence[:, 0]), pa.array(evidence[:, 1])], names=["label", "n", "share"])

    rows = sample.mapInArrow(measure, "label string, n double, share double").toPandas()
    rows = rows.sort_values(["label", "n", "share"])
    curve = _fit_curve(rows[["n", "share"]].to_numpy(), (rows["label"] == "1").to_numpy(dtype=float))
    return ToxicityModel(characters, terms, curve)


_tools: dict = {}


def toxicity_of(model: ToxicityModel, docs: DataFrame, text: str = "text") -> Column:
    """Probability that a text of ``docs`` is toxic; a null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        own = shared.value
        if _tools.get("model") is not own:
            _tools.update(model=own, restorer=_Restorer(own.characters), terms=_Terms(own.terms))
        evidence = _evidence(texts, _tools["restorer"], _tools["terms"])
        return pa.array(1 / (1 + np.exp(-np.clip(own.curve[0] + evidence @ own.curve[1:], -30, 30))))

    return F.arrow_udf(predict, "double").asNondeterministic()(F.col(text))
