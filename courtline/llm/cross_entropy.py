"""Cross-entropy difference: is a text more like the target than like the corpus at large?

Two n-gram models are counted in one pass over the whole corpus: the
background from every text and the target from the texts marked as such.  They
are matched: the same vocabulary (the 256 byte values, so nothing is out of
it), orders and smoothing.  A text's score is the mean, over its tokens, of
the background's loss minus the target's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.words import blocks, mixed, text_bytes
from courtline.session import shared_dir

VOCABULARY = 256
ORDER = 4
# Longer n-grams share this many cells, so a model's size does not depend on
# the corpus; the first two orders are counted exactly.
CELL_BITS = 21
# Pseudo-count of the next lower order's estimate.
SMOOTHING = 8.0


def _cells(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """For each order, the cell of the n-gram that ends at each byte; zeros stand before the first of each text."""
    tokens = data.astype(np.uint64)
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams, found = tokens, []
    for order in range(1, ORDER + 1):
        if order > 1:
            earlier = np.zeros(len(tokens), np.uint64)
            earlier[order - 1 :] = tokens[: max(0, len(tokens) - order + 1)]
            earlier[place < order - 1] = 0
            grams = grams | earlier << np.uint64(8 * (order - 1))
        found.append((grams if order < 3 else mixed(grams + np.uint64(order)) >> np.uint64(64 - CELL_BITS)).astype(np.int64))
    return found


def _table_sizes() -> list[int]:
    return [VOCABULARY ** (k + 1) if k < 2 else 1 << CELL_BITS for k in range(ORDER)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's n-gram counts, summed before they leave the task."""
    tables = [np.zeros((2, size), np.int64) for size in _table_sizes()]
    for block in blocks(batches, "text"):
        data, bounds = text_bytes(block.column("text"))
        target = np.repeat(pc.fill_null(block.column("is_target"), False).to_numpy(zero_copy_only=False), np.diff(bounds))
        for table, cells in zip(tables, _cells(data, bounds)):
            table[0] += np.bincount(cells, minlength=table.shape[1])
            table[1] += np.bincount(cells[target], minlength=table.shape[1])
    for order, table in enumerate(tables):
        held = np.flatnonzero(table[0])
        for first in range(0, len(held), 100_000):
            cells = held[first : first + 100_000]
            yield pa.record_batch(
                [pa.array(np.full(len(cells), order, np.int32)), pa.array(cells), pa.array(table[0, cells]), pa.array(table[1, cells])],
                ["n", "cell", "background", "target"],
            )


@dataclass(frozen=True)
class NgramPair:
    """Counts of the background (row 0) and the target (row 1), one table for each order."""

    tables: tuple[np.ndarray, ...]

    def gains(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For every byte, the background model's loss minus the target's, in nats; no text is context for the next."""
        cells = _cells(data, bounds)
        first = bounds[:-1][np.diff(bounds) > 0]
        chances = []
        for model in (0, 1):
            context = np.float32(self.tables[0][model].sum())
            chance: np.ndarray | np.float32 = np.float32(1 / VOCABULARY)
            for table, at in zip(self.tables, cells):
                seen = table[model][at]
                chance = (seen + np.float32(SMOOTHING) * chance) / (np.maximum(context, seen) + np.float32(SMOOTHING))
                # The context of the next order is this n-gram one byte earlier.
                context = np.r_[np.float32(0), seen[:-1]]
                context[first] = 0
            chances.append(chance)
        return np.log(chances[1]) - np.log(chances[0])


def fit_ngrams(docs: DataFrame, text: str = "text", is_target: str = "is_target") -> NgramPair:
    """Both models from all rows of ``docs``; a null text counts as empty, a null mark as false."""
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(text).alias("text"), F.col(is_target).alias("is_target"))
    counts = rows.mapInArrow(_count, "n int, cell long, background long, target long")
    totals = counts.groupBy("n", "cell").agg(F.sum("background").alias("background"), F.sum("target").alias("target")).toPandas()
    tables = []
    for order, size in enumerate(_table_sizes()):
        own = totals[totals["n"] == order]
        table = np.zeros((2, size), np.float32)
        table[0, own["cell"]], table[1, own["cell"]] = own["background"], own["target"]
        tables.append(table)
    return NgramPair(tuple(tables))


def cross_entropy_difference(text: Column, model: NgramPair) -> Column:
    """The mean gain per token of the target model over the background: above 0, the text is more like the target.

    A null or empty text has no token and scores 0.
    """

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [np.zeros(0)]
            for block in blocks([pa.record_batch([column], ["text"])], "text"):
                data, bounds = text_bytes(block.column(0))
                gains = model.gains(data, bounds).astype(np.float64) if len(data) else np.zeros(0)
                # Summed text by text, so that rounding doesn't depend on the rows before either.
                parts.append(np.array([gains[a:b].sum() / max(1, b - a) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]))
            yield pa.array(np.concatenate(parts), pa.float64())

    return F.arrow_udf(score, T.DoubleType())(text)
