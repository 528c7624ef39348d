"""Quality scores from two compression dictionaries.

One zstandard dictionary is built from good text and one from bad.  A text that
shrinks more with the good one reads like the good examples.  The difference of
the two sizes, divided by their sum, becomes a probability by logistic
regression on labelled texts that neither dictionary has seen.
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

from courtline.llm.sampling import about

DICTIONARY_BYTES = 112_640
CHUNK_CHARS = 2_048
SAMPLE_CHUNKS = 6_000
CALIBRATION_ROWS = 6_000
LEVEL = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries of good and bad text, and the line that turns size differences into log odds."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _dictionary(samples: list[str]) -> bytes:
    """A trained dictionary; with too few samples to train on, their text itself."""
    data = [s.encode() for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, data, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(data)[-DICTIONARY_BYTES:].rjust(8, b" ")


class _Sizes:
    """Compressed sizes of whole texts with either dictionary, chunk by chunk so that a long text keeps its use of them."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self._compressors = []
        for content in (good, bad):
            held = zstandard.ZstdCompressionDict(content)
            held.precompute_compress(level=LEVEL)
            self._compressors.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False))

    def difference(self, text: str | None) -> float:
        """Size with the bad dictionary minus size with the good one, over their sum; 0 for an empty text."""
        data = (text or "").encode()
        if not data:
            return 0.0
        step = 2 * CHUNK_CHARS
        good, bad = (sum(len(c.compress(data[i : i + step])) for i in range(0, len(data), step)) for c in self._compressors)
        return (bad - good) / (bad + good)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the most likely logistic curve, with one doubtful example of each class added."""
    x, y = np.r_[x, 0.0, 0.0], np.r_[y, 0.0, 1.0]
    scale = x.std() or 1.0
    rows, weights = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (y - p) - 1e-2 * weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0] / scale), float(weights[1])


def fit_quality(labelled: DataFrame, text: str = "text", quality: str = "quality") -> CompressionClassifier | None:
    """Dictionaries and calibration from rows with a text and a quality of 0 or 1; None unless both occur.

    Bounds: about SAMPLE_CHUNKS chunks of CHUNK_CHARS characters for each
    dictionary, drawn from all parts of all texts, and CALIBRATION_ROWS texts.
    The two are drawn from different halves of the rows.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(quality).alias("good")).where("text != '' AND good IN (0, 1)")
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(CHUNK_CHARS))
    chunks = rows.where(half == 0).select("good", F.explode(F.transform(starts, lambda i: F.substring("text", i, CHUNK_CHARS))).alias("chunk"))
    dictionaries = []
    for label in (1, 0):
        sample = about(chunks.where(F.col("good") == label), F.col("chunk"), SAMPLE_CHUNKS).select("chunk").toPandas()["chunk"]
        if sample.empty:
            return None
        dictionaries.append(_dictionary(sorted(sample)))
    good, bad = dictionaries

    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = _Sizes(good, bad)
        for column in texts:
            yield pa.array([sizes.difference(t) for t in column.to_pylist()], pa.float64())

    measured = about(rows.where(half == 1), F.col("text"), CALIBRATION_ROWS).select(
        F.arrow_udf(measure, T.DoubleType())("text").alias("x"), F.col("good").cast("double").alias("y")
    )
    points = measured.toPandas()
    return CompressionClassifier(good, bad, *_logistic(points["x"].to_numpy(), points["y"].to_numpy()))


def quality_score(text: Column, model: CompressionClassifier | None) -> Column:
    """The probability that a whole text is of good quality, from 0 to 1.

    A null or empty text has no size difference and gets the curve's value at
    0.  Without a model (no labels of one kind) every text scores 0.5.
    """
    if model is None:
        return F.lit(0.5)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = _Sizes(model.good, model.bad)
        for column in texts:
            odds = np.array([sizes.difference(t) for t in column.to_pylist()]) * model.slope + model.offset
            yield pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64())

    return F.arrow_udf(score, T.DoubleType())(text)
