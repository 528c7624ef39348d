"""Importance resampling: draw from a corpus so that the draw reads like a target text collection.

Texts are compared by the words and word pairs they hold, counted in a fixed
number of buckets.  A bucket's gain says how much likelier its words are in the
target than in the corpus; a document's weight is its mean gain.  Adding fixed
random noise to the weights and taking the highest sums draws documents without
replacement, each with a chance that grows with its weight.
"""

from __future__ import annotations

import math
import operator
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtline.llm.words import blocks
from courtline.operators.joins import broadcast_if_small
from courtline.session import shared_dir

BUCKETS = 10_000
# Digits, letters a-z and everything beyond ASCII, as UTF-8 bytes.
_WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
# Longer texts are counted in pieces of this many words.
PIECE_WORDS = 100_000
# N-grams of one table; a table of this size fits the processor's cache.
TABLE_GRAMS = 50_000


class Interned:
    """The distinct n-grams of one batch in an open-addressed table.

    ``slots`` holds the table slot of every occurrence.  A slot keeps its
    n-gram's hash, first occurrence, bucket and number of occurrences.
    """

    def __init__(self, grams: list[bytes]) -> None:
        hashes = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(grams))
        bits = max(4, (2 * len(grams)).bit_length())
        keys, first = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int64)
        self.slots = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        open_ = np.arange(len(grams))
        while len(open_):
            at = self.slots[open_]
            free = first[at] < 0
            first[at[free]] = open_[free]
            keys[at[free]] = hashes[first[at[free]]]
            same = keys[at] == hashes[open_]
            # Equal hashes are not yet equal n-grams.
            alike = np.flatnonzero(same & (first[at] != open_))
            owners = map(grams.__getitem__, first[at[alike]].tolist())
            same[alike] = np.fromiter(map(operator.eq, map(grams.__getitem__, open_[alike].tolist()), owners), bool, len(alike))
            open_ = open_[~same]
            self.slots[open_] = (self.slots[open_] + 1) & ((1 << bits) - 1)
        used = np.flatnonzero(first >= 0)
        self.buckets = np.zeros(1 << bits, np.int32)
        self.buckets[used] = [zlib.crc32(grams[i]) % BUCKETS for i in first[used].tolist()]
        self.counts = np.bincount(self.slots, minlength=1 << bits)


def _pieces(texts: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
    """Row, number of words and n-grams of each text, or of each piece of a long one."""
    for row, text in enumerate(pc.fill_null(texts, "").to_pylist()):
        words = _WORDS(text.encode().lower())
        for first in range(0, len(words), PIECE_WORDS):
            piece = words[first : first + PIECE_WORDS]
            after = words[first + 1 : first + PIECE_WORDS + 1]
            yield row, len(piece), [*piece, *map(b" ".join, zip(piece, after))]


def _interned(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Interned]]:
    """Batches of n-grams, each with its texts' rows, words and n-grams and the table of the batch."""
    rows, words, sizes, grams = [], [], [], []
    for row, count, found in _pieces(texts):
        rows.append(row)
        words.append(count)
        sizes.append(len(found))
        grams += found
        if len(grams) > TABLE_GRAMS:
            yield np.array(rows), np.array(words), np.array(sizes), Interned(grams)
            rows, words, sizes, grams = [], [], [], []
    if grams:
        yield np.array(rows), np.array(words), np.array(sizes), Interned(grams)


def bucket_counts(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for block in blocks(batches, "text"):
            for *_, table in _interned(block.column("text")):
                np.add.at(total, table.buckets, table.counts)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = texts.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, n long")
    found = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def text_weight(text: Column, gains: np.ndarray) -> Column:
    """``(n_words, n_features, weight)`` of a text: its words, its n-grams and their mean gain, rounded down."""

    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            words, grams, sums = (np.zeros(len(column), np.int64) for _ in range(3))
            first = 0
            for block in blocks([pa.record_batch([column], ["text"])], "text"):
                for rows, n_words, sizes, table in _interned(block.column("text")):
                    edges = np.r_[0, np.cumsum(sizes)[:-1]]
                    gained = np.add.reduceat(gains[table.buckets][table.slots], edges)
                    for total, part in ((words, n_words), (grams, sizes), (sums, gained)):
                        np.add.at(total, first + rows, part)
                first += block.num_rows
            values = [pa.array(v) for v in (words, grams, sums // np.maximum(grams, 1))]
            yield pa.StructArray.from_arrays(values, ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, "n_words long, n_features long, weight long")(text)


def _noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Draw ``percent`` % of the documents of at least ``min_words`` words, rounded down, by likeness to ``target``.

    Returns every document's id, ``n_features``, ``weight``, ``score`` and
    ``rank`` (1 for the highest score; null if not drawn).  Equal scores go to
    the smaller id.  A null text has no words, and a text without words weighs
    0; an empty table or target is allowed.  Repeated rows are ranked each for
    itself.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target, text_column))
    weighed = docs.select("doc_id", text_weight(F.col("text"), gains).alias("found")).select("doc_id", "found.*")
    scored = weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).withColumn("eligible", F.col("n_words") >= min_words)
    scored = scored.checkpoint()
    # Scores are whole numbers in a narrow range, so their histogram is small at any size of the corpus,
    # and the noise keeps each score rare.
    histogram = scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    before = histogram.select(F.col("score"), F.lit(True).alias("eligible"), F.coalesce(higher, F.lit(0)).alias("before"))
    drawn = scored.where("eligible").count() * percent // 100
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id"))
    return (
        scored.join(broadcast_if_small(before), ["score", "eligible"], "left")
        .withColumn("place", place.cast("long"))
        .select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
    )
