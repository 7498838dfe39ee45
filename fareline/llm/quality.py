"""Text quality: a factorisation machine over hashed words, structure statistics and metadata.

A document is a sparse vector x: the share of each hashed word (scaled to
length one), a few statistics of its structure, and numeric metadata.  The
model adds a weight for each entry and, for each pair of entries, the product
of the entries' low-rank vectors.  All pairs together cost linear time, since

    sum over pairs <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i|^2 x_i^2) / 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.sampling import training_texts
from fareline.llm.text_batches import LOWER, SPACE, Piece, SpanHasher, piece_groups, word_spans

WORD_BUCKETS = 1 << 12
#: Labelled documents of each class that the model is fitted on, at most (about).
ROWS_PER_CLASS = 1500
RANK = 8
EPOCHS = 12

#: Classes of ASCII bytes: 1 lower-case letter (and all of other scripts), 2 upper-case letter, 3 digit, 4 symbol.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[33:127] = 4
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 3, 2, 1, 1
STATISTICS = ("length", "lower", "upper", "digits", "symbols", "lines", "word_length", "repeats", "variety")


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray


def _piece_counts(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word owner, word bucket, and sums per text: bytes, five byte classes, words, word bytes, repeats."""
    kinds = _KIND[piece.data]
    starts, ends = word_spans(SPACE[piece.data])
    owner = piece.owner(starts)
    hashes = SpanHasher(LOWER[piece.data])(starts, ends)
    repeat = np.zeros(len(starts))
    repeat[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    n = len(piece.rows)
    sums = [np.diff(piece.bounds), *(piece.sums(kinds == k) for k in (1, 2, 3, 4)), piece.sums(piece.data == 10),
            np.bincount(owner, minlength=n), np.bincount(owner, ends - starts, n), np.bincount(owner, repeat, n)]
    return owner, (hashes >> np.uint64(64 - 12)).astype(np.int64), np.stack(sums, axis=1)


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of texts: rows, then owner, bucket and value of the word entries, then the statistics."""
    for group in piece_groups(column):
        rows, pairs, sums = None, None, 0
        for piece in group:
            owner, bucket, own = _piece_counts(piece)
            found = np.bincount(owner * WORD_BUCKETS + bucket, minlength=len(piece.rows) * WORD_BUCKETS) \
                if len(piece.rows) * WORD_BUCKETS < 4 * len(owner) + WORD_BUCKETS else None
            if found is None:
                keys, counts = np.unique(owner * WORD_BUCKETS + bucket, return_counts=True)
            else:
                keys = np.flatnonzero(found)
                counts = found[keys]
            if pairs is not None:  # the next piece of one long text
                keys, back = np.unique(np.concatenate([pairs[0], keys]), return_inverse=True)
                counts = np.bincount(back, np.concatenate([pairs[1], counts]))
            rows, pairs, sums = piece.rows, (keys, counts), sums + own
        owner, bucket = pairs[0] // WORD_BUCKETS, pairs[0] % WORD_BUCKETS
        value = pairs[1].astype(np.float64)
        norm = np.sqrt(np.bincount(owner, value * value, len(rows)))
        size, words = np.maximum(sums[:, 0], 1), np.maximum(sums[:, 6], 1)
        kinds = np.bincount(owner, minlength=len(rows))
        stats = np.column_stack([np.log1p(sums[:, 0]), *(sums[:, k] / size for k in (1, 2, 3, 4)), sums[:, 5] / words,
                                 np.log1p(sums[:, 7] / words), sums[:, 8] / words, kinds / np.minimum(words, WORD_BUCKETS)])
        yield rows, owner, bucket, value / norm[owner], stats


def _metadata(columns: list[pa.Array], rows: int) -> np.ndarray:
    """Signed logarithms of numeric metadata; missing values are zero."""
    values = [np.nan_to_num(np.asarray(c.cast(pa.float64()).fill_null(0.0)), posinf=0.0, neginf=0.0) for c in columns]
    return np.column_stack([np.sign(v) * np.log1p(np.abs(v)) for v in values]) if values else np.zeros((rows, 0))


def train_factorisation_machine(owner, bucket, value, dense, target, rank=RANK, epochs=EPOCHS, seed=7) -> QualityModel:
    """Fit by Adam on small batches; the rows are a bounded sample."""
    n, rng = len(target), np.random.default_rng(seed)
    mean, scale = (dense.mean(axis=0), dense.std(axis=0) + 1e-3) if n else (np.zeros(dense.shape[1]), np.ones(dense.shape[1]))
    size = WORD_BUCKETS + dense.shape[1]
    state = {"b": np.zeros(1), "w": np.zeros(size), "v": rng.normal(0, 0.01, (size, rank))}
    first, second = ({k: np.zeros_like(x) for k, x in state.items()} for _ in range(2))
    order, step = np.argsort(owner, kind="stable"), 0
    starts = np.searchsorted(owner[order], np.arange(n + 1))
    for _ in range(epochs if n and 0 < target.sum() < n else 0):
        for batch in np.array_split(rng.permutation(n), max(1, n // 64)):
            x = np.zeros((len(batch), size))
            for i, row in enumerate(batch):
                own = order[starts[row]:starts[row + 1]]
                x[i, bucket[own]] = value[own]
            x[:, WORD_BUCKETS:] = np.clip((dense[batch] - mean) / scale, -4, 4) / 4
            summed, squares = x @ state["v"], x * x
            logit = state["b"] + x @ state["w"] + 0.5 * (summed ** 2 - squares @ state["v"] ** 2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target[batch]) / len(batch)
            slopes = {"b": error.sum(keepdims=True), "w": x.T @ error + 1e-5 * state["w"],
                      "v": x.T @ (error[:, None] * summed) - (squares.T @ error)[:, None] * state["v"] + 1e-5 * state["v"]}
            step += 1
            for k, slope in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                state[k] -= 0.02 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(float(state["b"][0]), state["w"], state["v"], mean, scale)


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality", metadata: tuple[str, ...] = (),
                      rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Fit on a bounded sample of labelled texts (label 1: good, 0: poor); near copies count once.

    Features are taken on the executors; the driver gets, for each sampled
    text, at most one number per word bucket.
    """
    sample = training_texts(docs, labels, key, label, text, rows_per_class, metadata)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target = np.asarray(batch.column(0).cast(pa.float64()))
            more = _metadata(batch.columns[2:], len(batch))
            for rows, owner, bucket, value, stats in features(batch.column(1)):
                cuts = np.searchsorted(owner, np.arange(len(rows) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(target[rows]), pa.ListArray.from_arrays(cuts, pa.array(bucket.astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(value.astype(np.float32))),
                    pa.array(list(np.column_stack([stats, more[rows]])), pa.list_(pa.float64()))],
                    names=["target", "bucket", "value", "dense"])

    table = sample.mapInArrow(
        extract, "target double, bucket array<int>, value array<float>, dense array<double>").toArrow()
    # Rows arrive in any order; sorting them makes the model the same in every run.
    table = table.combine_chunks()
    target = np.asarray(table["target"], dtype=np.float64)
    dense = np.array(table["dense"].to_pylist(), dtype=np.float64).reshape(len(target), len(STATISTICS) + len(metadata))
    order = np.lexsort([*dense.T, target])
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    lengths = np.array([len(x) for x in table["bucket"]], dtype=np.int64)
    flat = lambda name: np.concatenate([np.asarray(c.flatten()) for c in table[name].chunks] or [np.zeros(0)])
    return train_factorisation_machine(np.repeat(rank, lengths), flat("bucket").astype(np.int64), flat("value"),
                                       dense[order], target[order])


def score_quality(model: QualityModel, column: pa.Array, metadata: list[pa.Array]) -> np.ndarray:
    """Probability of label 1 for each text, in time linear in the entries of its vector."""
    out, more = np.zeros(len(column)), _metadata(metadata, len(column))
    weights, factors = model.weights, model.factors
    for rows, owner, bucket, value, stats in features(column):
        n = len(rows)
        dense = np.clip((np.column_stack([stats, more[rows]]) - model.mean) / model.scale, -4, 4) / 4
        logit = model.bias + dense @ weights[WORD_BUCKETS:] + np.bincount(owner, value * weights[bucket], n)
        for k in range(factors.shape[1]):
            entries = value * factors[bucket, k]
            summed = np.bincount(owner, entries, n) + dense @ factors[WORD_BUCKETS:, k]
            squares = np.bincount(owner, entries ** 2, n) + dense ** 2 @ factors[WORD_BUCKETS:, k] ** 2
            logit += 0.5 * (summed ** 2 - squares)
        out[rows] = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return out


def quality_of(model: QualityModel, docs: DataFrame, text: str = "text", metadata: tuple[str, ...] = ()) -> Column:
    """Probability that a text of ``docs`` is good; null and empty texts are scored as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array, *more: pa.Array) -> pa.Array:
        return pa.array(score_quality(shared.value, texts, list(more)))

    return F.arrow_udf(predict, "double").asNondeterministic()(F.col(text), *[F.col(m) for m in metadata])
