"""Words, word hashes and shingles of whole Arrow text columns, as numpy arrays.

A word is a maximal run of bytes other than the six ASCII white-space
characters.  All functions work on the UTF-8 bytes of many texts at once, so
their cost is a few array passes, not a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_JOIN = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def blocks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in pieces of about ``max_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and each row's first position in them with the total at the end.

    Null counts as the empty text.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, every other byte as it is."""
    return _LOWER[data]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of true positions that stays within one row."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = np.zeros(len(inside) + 1, bool)
    breaks[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | breaks[1:-1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(bounds, first, side="right") - 1


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word."""
    return runs(~_SPACE[data], bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the whole value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of byte spans, equal for equal bytes wherever they stand."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) >= len(self._powers):
            size = max(BLOCK_BYTES, len(data)) + 1
            self._powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE)])
            self._inverses = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _BASE_INVERSE)])
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self._inverses[starts])


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words of one row, and the index of its first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = hashes[:count].copy()
    for k in range(1, size):
        joined = joined * _JOIN + hashes[k : count + k]
    first = np.flatnonzero(rows[:count] == rows[size - 1 :])
    return mixed(joined[first] + np.uint64(size)), first


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int, hasher: SpanHasher) -> list[np.ndarray]:
    """Each row's sorted distinct ``size``-word shingles; with fewer words, the whole sequence is the one shingle."""
    starts, ends, rows = word_spans(data, bounds)
    words = hasher(data, starts, ends)
    hashes, first = windows(words, rows, size)
    counts = np.bincount(rows, minlength=len(bounds) - 1)
    edges = np.r_[0, np.cumsum(np.maximum(counts - size + 1, 0))]
    sets = [np.unique(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    word_edges = np.r_[0, np.cumsum(counts)]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = word_edges[row], word_edges[row + 1]
        sets[row] = windows(words[a:b], rows[a:b], int(b - a))[0]
    return sets
