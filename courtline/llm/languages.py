"""Language identification with one Bloom filter for all languages.

The filter's cells are bit masks with one bit for each language, however many, so a look-up
returns every language in which an n-gram is common.  A text belongs to the
language that holds most of its n-grams, after taking away the hits that the
filter's fill would give any n-gram by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.sampling import about_each
from courtline.llm.words import blocks, mixed, text_bytes

GRAM_BYTES = 4
HASHES = 3
CELLS_PER_GRAM = 24
WORD_BITS = 64
# An n-gram enters a language's filter if it makes up at least this share of
# the language's n-grams; so no language can have more than 1 / MIN_SHARE.
MIN_SHARE = 2e-5
SAMPLE_ROWS = 20_000
UNKNOWN = "und"

# Letters in lower case; every other ASCII character counts as a space.
_FOLDED = np.full(256, 32, np.uint8)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)

RESULT = T.StructType(
    [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("known_share", T.DoubleType())]
)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram of the texts' folded bytes as one number, and its row; runs of spaces alone are left out."""
    data, bounds = text_bytes(column)
    data = _FOLDED[data]
    count = max(0, len(data) - GRAM_BYTES + 1)
    grams = np.zeros(count, np.uint64)
    for k in range(GRAM_BYTES):
        grams = grams << np.uint64(8) | data[k : count + k].astype(np.uint64)
    rows = np.repeat(np.arange(len(column)), np.diff(bounds))
    whole = (rows[:count] == rows[GRAM_BYTES - 1 :]) & (grams != np.uint64(0x20202020)) if count else np.zeros(0, bool)
    return grams[whole], rows[:count][whole]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        grams, rows = _grams(block.column("text"))
        langs, codes = np.unique(np.array(block.column("lang").to_pylist(), str), return_inverse=True)
        # A gram has 32 bits, which leaves the upper half for the language.
        keys, counts = np.unique(codes[rows].astype(np.uint64) << np.uint64(32) | grams, return_counts=True)
        names, grams = langs[(keys >> np.uint64(32)).astype(np.int64)], keys & np.uint64(0xFFFFFFFF)
        yield pa.record_batch(
            [pa.array(names, pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts, pa.int64())], ["lang", "gram", "n"]
        )


@dataclass(frozen=True)
class LanguageFilter:
    """Bit masks of languages by hashed n-gram, and each language's chance of a false hit."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_hits: np.ndarray

    @staticmethod
    def build(languages: tuple[str, ...], grams: np.ndarray, codes: np.ndarray) -> LanguageFilter:
        """The filter that holds gram ``grams[i]`` for language number ``codes[i]``."""
        most = int(np.bincount(codes, minlength=1).max())
        cells = np.zeros((-(-len(languages) // WORD_BITS), 1 << max(10, (most * CELLS_PER_GRAM).bit_length())), np.uint64)
        for slots in _slots(grams, cells.shape[1]):
            np.bitwise_or.at(cells, (codes // WORD_BITS, slots), np.uint64(1) << (codes % WORD_BITS).astype(np.uint64))
        fill = np.array([_has(cells, k).mean() for k in range(len(languages))])
        return LanguageFilter(languages, cells, fill**HASHES)

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """Every language of each gram, as bit masks: one row of words for every 64 languages."""
        first, *others = _slots(grams, self.cells.shape[1])
        found = self.cells[:, first]
        for slots in others:
            found &= self.cells[:, slots]
        return found

    def hits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language, the n-grams found beyond chance; and each text's number of n-grams."""
        grams, rows = _grams(column)
        masks = self.masks(grams)
        total = np.bincount(rows, minlength=len(column))
        found = [np.bincount(rows[_has(masks, k)], minlength=len(column)) for k in range(len(self.languages))]
        raw = np.stack(found, axis=1)
        return np.maximum(0, (raw - total[:, None] * self.false_hits) / (1 - self.false_hits)), total


def _has(masks: np.ndarray, language: int) -> np.ndarray:
    return (masks[language // WORD_BITS] >> np.uint64(language % WORD_BITS) & np.uint64(1)).astype(bool)


def _slots(grams: np.ndarray, size: int) -> list[np.ndarray]:
    spread = mixed(grams + np.uint64(1))
    step = spread >> np.uint64(32) | np.uint64(1)
    return [((spread + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64) for k in range(HASHES)]


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = SAMPLE_ROWS) -> LanguageFilter | None:
    """A filter learned from the rows with a text and a language, about ``max_rows`` for each language; None without any.

    A rare language is learned from all its rows, however many the others have.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counted = about_each(rows, F.col("text"), "lang", max_rows).mapInArrow(_count, "lang string, gram long, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = counted.checkpoint()
    totals = {row["lang"]: row["n"] for row in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return None
    languages = tuple(sorted(totals))
    least = F.create_map(*[F.lit(x) for name in languages for x in (name, totals[name] * MIN_SHARE)])
    common = counted.where(F.col("n") >= least[F.col("lang")]).select("lang", "gram").toPandas()
    codes = common["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilter.build(languages, common["gram"].to_numpy(np.int64).astype(np.uint64), codes)


def _identify(texts: Iterator[pa.Array], model: LanguageFilter) -> Iterator[pa.Array]:
    names = np.array(model.languages, object)
    for column in texts:
        parts = []
        for block in blocks([pa.record_batch([column], ["text"])], "text"):
            hits, total = model.hits(block.column(0))
            best = hits.argmax(axis=1)
            most = hits.max(axis=1)
            score = np.where(most > 0, most / np.maximum(hits.sum(axis=1), 1e-9), 0.0)
            fields = [pa.array(names[best], pa.string()), pa.array(score), pa.array(np.minimum(1.0, most / np.maximum(total, 1)))]
            parts.append(pa.StructArray.from_arrays(fields, RESULT.names))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("known_share", pa.float64())]))


def language_of(text: Column, model: LanguageFilter | None) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``known_share`` for whole texts.

    ``score`` is the winner's part of all languages' hits and ``known_share``
    the part of the text's n-grams that are common in it.  A text that is null
    or has no letter is ``und`` with scores of 0, and so is every text where
    there was nothing to learn from.  Equal hits go to the first language by
    name.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("known_share"))
    if model is None:
        return unknown

    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _identify(texts, model)

    return F.when(text.rlike(r"\p{L}"), F.arrow_udf(identify, RESULT)(text)).otherwise(unknown)
