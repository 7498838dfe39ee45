"""Fast numpy views of Arrow text columns, for operators that score whole texts.

A column of texts is cut into pieces of about half a megabyte.  In a piece the
texts lie one after another in a byte array, each followed by a space, with one
space in front that belongs to none, so no word or n-gram ever spans two documents.  A text longer
than a piece is spread over several pieces, cut at white space: nothing is
truncated, and memory does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19

#: ASCII white space: space and the control characters 9 to 13.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1


@dataclass
class Piece:
    """Texts of the column's ``rows``; text ``j`` is ``data[bounds[j]:bounds[j + 1]]``, never empty; bounds[0] is 1."""

    rows: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per byte over each text."""
        return np.add.reduceat(values, self.bounds[:-1], dtype=np.float64)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index in ``rows`` of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def byte_view(column: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return memoryview(column.buffers()[2] or b""), offsets


def make_piece(rows, texts) -> Piece:
    """A piece that holds the given byte strings, one for each row."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)], dtype=np.int64)
    return Piece(np.asarray(rows, dtype=np.int64), data, bounds)


def windows(text: memoryview, limit: int = PIECE_BYTES) -> Iterator[memoryview]:
    """Cut a long text at white space into parts of about ``limit`` bytes; a longer word stays whole."""
    start, size = 0, len(text)
    while start < size:
        end = start + limit
        while end < size:
            spaces = np.flatnonzero(SPACE[np.frombuffer(text[end:end + limit], dtype=np.uint8)])
            if len(spaces):
                end += int(spaces[0])
                break
            end += limit
        yield text[start:min(end, size)]
        start = end


def piece_groups(column: pa.Array) -> Iterator[Iterator[Piece]]:
    """Pieces of a text column, grouped so that every text lies within one group."""
    if not len(column):
        return
    view, offsets = byte_view(column)
    first, n = 0, len(column)
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1)
        if offsets[last] - offsets[first] > 2 * PIECE_BYTES:
            long_text = view[offsets[first]:offsets[last]]
            yield (make_piece([first], [part]) for part in windows(long_text))
        else:
            yield iter([make_piece(np.arange(first, last),
                                   [view[offsets[i]:offsets[i + 1]] for i in range(first, last)])])
        first = last


def word_spans(separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs between separators; the first and last byte are separators."""
    edges = np.flatnonzero(separator[1:] != separator[:-1]) + 1
    return edges[0::2], edges[1::2]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


class SpanHasher:
    """64-bit hashes of any spans of a byte array, from one running sum (modulo 2**64)."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(21, int(len(data)).bit_length())
        powers, self.inverse = _powers(size)
        self.running = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(data.astype(np.uint64) * powers[:len(data)], out=self.running[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.running[ends] - self.running[starts]) * self.inverse[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(29)
        return h
