"""Quality rules: counts of words, symbols and repetition, and bands of compressibility.

Text that a general compressor shrinks far more than prose is repetitive; text
that it can hardly shrink is noise.  Both whole texts and fixed chunks are
measured, so that a repetitive or random stretch inside a long text is seen
too.  Short texts compress less than long ones, so every length has its own
limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from courtline.llm.words import SpanHasher, blocks, runs, text_bytes, windows, word_spans

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class Band:
    """Lowest and highest accepted compressed share of texts of at least ``min_bytes`` bytes."""

    min_bytes: int
    lowest: float
    highest: float


# The shares of zstandard's level 3.  Prose of a few hundred bytes keeps 45 to
# 75 % of its size, long prose 30 to 50 %; base64 keeps 76 % and random
# printable characters 83 %.
TEXT_BANDS = (Band(200, 0.20, 0.86), Band(1_000, 0.15, 0.75), Band(4_000, 0.12, 0.72), Band(32_000, 0.08, 0.70))
CHUNK_BYTES = 4_096
CHUNK_BAND = Band(CHUNK_BYTES, 0.10, 0.73)
MAX_BAD_CHUNKS = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = T.StructType(
    [T.StructField(name, T.LongType()) for name in COUNTS]
    + [
        T.StructField("compressed_share", T.DoubleType()),
        T.StructField("bad_chunk_share", T.DoubleType()),
        T.StructField("in_band", T.BooleanType()),
    ]
)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return total[bounds[1:]] - total[bounds[:-1]]


def _seen_before(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item, whether an equal one stands earlier in its row, and whether one stands anywhere else in it."""
    order = np.lexsort((keys, rows))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    earlier, elsewhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    elsewhere[order[1:]] |= same
    elsewhere[order[:-1]] |= same
    return earlier, elsewhere


def _counts(data: np.ndarray, bounds: np.ndarray, hasher: SpanHasher) -> dict[str, np.ndarray]:
    n_rows = len(bounds) - 1
    starts, ends, rows = word_spans(data, bounds)
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    begins_char = (data & 0xC0) != 0x80

    hashes, first = windows(hasher(data, starts, ends), rows, REPEAT_WINDOW)
    repeated = first[_seen_before(hashes, rows[first])[1]]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + REPEAT_WINDOW, -1)

    line_starts, line_ends, line_rows = runs(data != 10, bounds)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_rows = line_starts[has_word], line_ends[has_word], line_rows[has_word]
    duplicate = _seen_before(hasher(data, line_starts, line_ends), line_rows)[0]

    return {
        "n_words": np.bincount(rows, minlength=n_rows),
        "word_chars": _sums(begins_char & (np.cumsum(in_word[:-1]) > 0), bounds),
        "n_symbols": _sums(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)), bounds),
        "n_dup_lines": np.bincount(line_rows[duplicate], minlength=n_rows),
        "n_repeat_words": np.bincount(rows[np.cumsum(cover[:-1]) > 0], minlength=n_rows),
    }


def _share(text: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return len(compressor.compress(text)) / len(text)


def _compression(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float | None, float, bool]:
    """Compressed share of the text, share of its chunks outside their band, and whether the text is in its bands."""
    if not text:
        return None, 0.0, True
    share = _share(text, compressor)
    starts = [*range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if starts and len(text) % CHUNK_BYTES:
        # The last chunk is a full one too, so the end of the text is measured by the same limits.
        starts.append(len(text) - CHUNK_BYTES)
    chunks = [text[i : i + CHUNK_BYTES] for i in starts]
    bad = sum(not CHUNK_BAND.lowest <= _share(c, compressor) <= CHUNK_BAND.highest for c in chunks) / max(1, len(chunks))
    band = next((b for b in reversed(TEXT_BANDS) if len(text) >= b.min_bytes), None)
    return share, bad, (band is None or band.lowest <= share <= band.highest) and bad <= MAX_BAD_CHUNKS


def measure_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The measures of every text, as struct arrays of the same lengths."""
    hasher, compressor = SpanHasher(), zstandard.ZstdCompressor(level=3, write_checksum=False, write_content_size=False)
    for column in texts:
        parts = []
        for block in blocks([pa.record_batch([column], ["text"])], "text"):
            data, bounds = text_bytes(block.column(0))
            columns = {k: pa.array(v.astype(np.int64)) for k, v in _counts(data, bounds, hasher).items()}
            held = data.tobytes()
            found = [_compression(held[a:b], compressor) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            for name, values in zip(("compressed_share", "bad_chunk_share", "in_band"), zip(*found)):
                columns[name] = pa.array(values, pa.bool_() if name == "in_band" else pa.float64())
            parts.append(pa.StructArray.from_arrays(list(columns.values()), list(columns)))
        yield pa.concat_arrays(parts) if parts else pa.array([], to_arrow_type(MEASURES))


def quality_measures(text: Column | str) -> Column:
    """A struct of counts and compression figures of a text column.

    ``n_repeat_words`` counts the words inside any five-word window that occurs
    twice or more in the text; ``n_dup_lines`` the lines with a word that equal
    an earlier line.  A null text measures as the empty one: zero counts, no
    compressed share, and inside its band, since nothing speaks against it but
    its length.
    """
    return F.arrow_udf(measure_texts, MEASURES)(text)


def base_failed(measures: Column) -> Column:
    """True for texts of under 10 words, or with over a fifth of their words in repeated windows."""
    return (measures["n_words"] < MIN_WORDS) | (
        100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"]
    )


def with_quality(docs: DataFrame, text: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name``: the measures, ``base_failed`` and ``kept``.

    Every row stays, repeated rows and rows with nulls included.  A column
    that is already called ``name`` is replaced.
    """
    measured = docs.withColumn(name, quality_measures(F.col(text)))
    failed = base_failed(F.col(name))
    return measured.withColumn(name, F.col(name).withField("base_failed", failed).withField("kept", ~failed & F.col(name)["in_band"]))
