"""Licence notices in text, found passage by passage.

A notice may be one line among others or run over several wrapped lines.  So
the classifier judges every short line by itself and, over whole paragraphs
(lines without a line between them that lacks words), overlapping windows of
WINDOW words.

A sparse logistic regression over hashed word uni- and bigrams names the licence
family of each passage.  It learns from known wordings of each family, with
words dropped and foreign words around them, and from ordinary passages of the
corpus.  A quarter of both is held out of the fit; on it the class scores are
rescaled until they work as probabilities.  A passage counts as a notice only if
its probability is high and a known wording of that family is found in it too.
``unknown`` is a class of its own: notices that reserve or refer to rights
without naming a licence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.sampling import about
from courtline.llm.words import SpanHasher, blocks, lower_ascii, text_bytes, word_spans

# Common notices by family, as authors put them into their texts.
WORDINGS = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org",
        "Released under the Apache License 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GNU GPL v2 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Licensed under the MIT License.",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at mozilla.org",
    ),
    "unknown": (
        "All rights reserved.",
        "See the LICENSE file for the terms of use.",
        "Licensed under the terms of the license that comes with this work.",
        "No part of this work may be reproduced without permission.",
    ),
}
FAMILIES = tuple(WORDINGS)
UNKNOWN = "unknown"

FEATURES = 1 << 16
NEGATIVE_ROWS = 2_000
COPIES = 60
PROBABILITY = 0.5
# Least share of a wording's neighbouring word pairs that a passage must hold.
CONFIRMED = 0.6
# Words of a window, and how far the next one starts; any run of half a window's words lies whole in one.
WINDOW = 64
STEP = WINDOW // 2
# Weights are whole multiples of 1 / UNIT, so their sums don't depend on what else is summed.
UNIT = 1 << 16

_WORD = regex.compile(r"[\p{L}\p{N}]+")
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - FEATURES.bit_length() + 1)


@dataclass(frozen=True)
class Words:
    """All words of some texts: where they stand, and the hashed features of each and of it with the next one."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    single: np.ndarray
    paired: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray, hasher: SpanHasher) -> Words:
        """ASCII punctuation and line ends count as spaces."""
        data = lower_ascii(data)
        plain = np.where((data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)), data, 32).astype(np.uint8)
        starts, ends, rows = word_spans(plain, bounds)
        words = hasher(plain, starts, ends)
        pairs = (words * _PAIR + np.r_[words[1:], np.zeros(min(1, len(words)), np.uint64)]) * _PAIR
        return cls(starts, ends, rows, (words >> _SHIFT).astype(np.int64), (pairs >> _SHIFT).astype(np.int64))


def passages(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every line of at most WINDOW words, and of the windows over all other paragraphs."""
    if not len(words.rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    line = np.cumsum(data == 10)[words.starts]
    other_text = words.rows[1:] != words.rows[:-1]
    lines = np.flatnonzero(np.r_[True, other_text | (line[1:] != line[:-1]), True])
    paragraphs = np.flatnonzero(np.r_[True, other_text | (line[1:] > line[:-1] + 1), True])
    short = np.diff(lines) <= WINDOW
    first, end = lines[:-1][short], lines[1:][short]
    # A paragraph that is one short line has been taken already.
    whole = np.isin(paragraphs[:-1], first) & np.isin(paragraphs[1:], end) & (np.diff(np.searchsorted(lines, paragraphs)) == 1)
    opened, closed = paragraphs[:-1][~whole], paragraphs[1:][~whole]
    count = 1 + np.maximum(0, -(-(closed - opened - WINDOW) // STEP))
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    window = np.repeat(opened, count) + nth * STEP
    return np.r_[first, window], np.r_[end, np.minimum(window + WINDOW, np.repeat(closed, count))]


def _pairs(text: str) -> set[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return set(zip(words, words[1:]))


def confirmation(passage: str, family: str) -> float:
    """The largest share of a known wording's word pairs that stands in the passage."""
    held = _pairs(passage)
    return max(len(held & pairs) / len(pairs) for pairs in _WORDING_PAIRS[family])


_WORDING_PAIRS = {family: [_pairs(wording) for wording in wordings] for family, wordings in WORDINGS.items()}


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LicenceClassifier:
    """Weights of each feature for each family and, last, for ordinary text; then the calibration: a slope and an offset for each class."""

    weights: np.ndarray
    slope: float = 1.0
    offsets: np.ndarray | float = 0.0

    def scores(self, words: Words, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Uncalibrated class scores of the passages that start and end at these words."""
        scores = np.zeros((len(first), self.weights.shape[1]))
        if len(first):
            for k, weights in enumerate(self.weights.T):
                single, paired = (np.r_[0, np.cumsum(weights[f], dtype=np.int64)] for f in (words.single, words.paired))
                scores[:, k] = single[end] - single[first] + paired[end - 1] - paired[first]
        return scores / UNIT / np.sqrt(2 * (end - first) - 1)[:, None]

    def probabilities(self, words: Words, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _softmax(self.slope * self.scores(words, first, end) + self.offsets)


def _examples(ordinary: list[str]) -> tuple[list[str], np.ndarray]:
    """Ordinary passages and altered copies of the known wordings, surrounded by ordinary words, with their classes."""
    chance = np.random.default_rng(11)
    filler = np.array(" ".join(ordinary).split() or ["text"], object)
    texts, labels = list(ordinary), [len(FAMILIES)] * len(ordinary)
    for label, family in enumerate(FAMILIES):
        for wording in WORDINGS[family]:
            words = wording.split()
            for copy in range(COPIES):
                kept = [w for w in words if copy == 0 or chance.random() > 0.1]
                around = [list(chance.choice(filler, chance.integers(0, 1 + copy // 3))) for _ in range(2)]
                texts.append(" ".join([*around[0], *kept, *around[1]]))
                labels.append(label)
    return texts, np.array(labels)


def train(ordinary: list[str]) -> LicenceClassifier:
    """Fit on three quarters of all examples and calibrate on the rest."""
    texts, labels = _examples(ordinary)
    words = Words.of(*text_bytes(pa.array(texts, pa.string())), SpanHasher())
    edges = np.searchsorted(words.rows, np.arange(len(texts) + 1))
    usable = np.diff(edges) > 0
    held_out = np.random.default_rng(12).random(len(texts)) < 0.25
    fitted = LicenceClassifier(_fit(words, labels, usable & ~held_out))
    checked = np.flatnonzero(usable & held_out)
    slope, offsets = _calibrate(fitted.scores(words, edges[checked], edges[checked + 1]), labels[checked])
    return LicenceClassifier(fitted.weights, slope, offsets)


def _balance(labels: np.ndarray, classes: int) -> np.ndarray:
    """Weights that give every class the same say."""
    counts = np.bincount(labels, minlength=classes)
    return (1 / np.maximum(1, counts) / classes)[labels][:, None]


def _fit(words: Words, labels: np.ndarray, chosen: np.ndarray, rounds: int = 120, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on the chosen texts, by gradient steps of adaptive size."""
    n, classes = len(labels), len(FAMILIES) + 1
    inner = np.flatnonzero(words.rows[1:] == words.rows[:-1])
    features, rows = np.r_[words.single, words.paired[inner]], np.r_[words.rows, words.rows[inner]]
    features, rows = features[chosen[rows]], rows[chosen[rows]]
    known, columns = np.unique(features, return_inverse=True)
    share = 1 / np.sqrt(np.maximum(1, np.bincount(rows, minlength=n)))[rows]
    balance = np.where(chosen[:, None], _balance(labels, classes), 0)
    wanted = np.eye(classes)[labels]
    weights, speed = np.zeros((len(known), classes)), np.full((len(known), classes), 1e-8)
    for _ in range(rounds):
        scores = np.stack([np.bincount(rows, share * w[columns], minlength=n) for w in weights.T], axis=1)
        error = (_softmax(scores) - wanted) * balance
        slope = np.stack([np.bincount(columns, share * e[rows], minlength=len(known)) for e in error.T], axis=1) + decay * weights / len(known)
        speed += slope**2
        weights -= rate * slope / np.sqrt(speed)
    full = np.zeros((FEATURES, classes), np.int32)
    full[known] = np.rint(weights * UNIT)
    return full


def _calibrate(scores: np.ndarray, labels: np.ndarray, rounds: int = 500, rate: float = 0.5) -> tuple[float, np.ndarray]:
    """The slope and class offsets that make held-out scores the likeliest probabilities; 1 and 0 without examples."""
    slope, offsets = 1.0, np.zeros(scores.shape[1])
    balance, wanted = _balance(labels, scores.shape[1]), np.eye(scores.shape[1])[labels]
    for _ in range(rounds):
        error = (_softmax(slope * scores + offsets) - wanted) * balance
        slope = max(0.01, slope - rate * float((error * scores).sum()))
        offsets = offsets - rate * (error.sum(axis=0) + 0.001 * offsets)
    return slope, offsets


def fit_licences(docs: DataFrame, text: str = "text") -> LicenceClassifier:
    """A classifier whose ordinary passages come from about NEGATIVE_ROWS texts; those that hold a known wording are left out.

    They are lines and paragraphs, or WINDOW words from longer ones.
    """
    sample = about(docs.where(F.col(text) != "").select(F.col(text).alias("text")), F.col("text"), NEGATIVE_ROWS)
    pieces = F.concat(F.split("text", "\n"), F.split("text", r"\n\s*\n"))
    words = sample.select(F.explode(pieces).alias("piece")).select(F.split(F.trim("piece"), r"\s+").alias("words")).where("words[0] != ''")
    start = 1 + F.pmod(F.xxhash64("words"), F.greatest(F.lit(1), F.size("words") - WINDOW + 1)).cast("int")
    passage = words.select(F.concat_ws(" ", F.slice("words", start, WINDOW)).alias("passage"))
    ordinary = sorted(about(passage, F.col("passage"), NEGATIVE_ROWS).toPandas()["passage"])
    return train([p for p in ordinary if max(confirmation(p, f) for f in FAMILIES) < CONFIRMED])


def _notices(data: np.ndarray, bounds: np.ndarray, model: LicenceClassifier, hasher: SpanHasher) -> list[tuple]:
    """Row, first line, family, probability, confirmed share and text of every notice."""
    words = Words.of(data, bounds, hasher)
    first, end = passages(words, data)
    likely = model.probabilities(words, first, end)
    found = []
    for k in np.flatnonzero(likely[:, -1] < 1 - PROBABILITY).tolist():
        a, b = int(first[k]), int(end[k])
        notice = data[words.starts[a] : words.ends[b - 1]].tobytes().decode("utf-8", "replace")
        for family in (FAMILIES[int(likely[k, :-1].argmax())], UNKNOWN):
            share = confirmation(notice, family)
            if share >= CONFIRMED:
                found.append((-share, b - a, a, b, family, float(1 - likely[k, -1]), notice))
                break
    # Of overlapping passages the one that holds most of a wording stands, then the shortest.
    taken = {named: np.zeros(len(words.rows), bool) for named in (True, False)}
    notices = []
    for share, _, a, b, family, probability, notice in sorted(found):
        covered = taken[family != UNKNOWN][a:b]
        if not covered.any():
            covered[:] = True
            row = int(words.rows[a])
            line = int((data[bounds[row] : words.starts[a]] == 10).sum())
            notices.append((row, line, family, probability, -share, notice))
    return sorted(notices)


def licence_notices(docs: DataFrame, model: LicenceClassifier, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each notice: ``doc_id``, ``paragraph`` (number of its first line, from 0), ``family``, ``probability``, ``confirmed`` and ``notice``.

    ``confirmed`` is the share of a known wording found in the passage.
    Texts without a notice, null and empty ones included, give no row; repeated
    rows give theirs again.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for block in blocks(batches, "text"):
            found = _notices(*text_bytes(block.column("text")), model, hasher)
            at, *columns = zip(*found) if found else ((),) * 6
            types = (pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string())
            yield pa.record_batch(
                [block.column("doc_id").take(pa.array(at, pa.int64())), *map(pa.array, columns, types)],
                ["doc_id", "paragraph", "family", "probability", "confirmed", "notice"],
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, paragraph int, family string, probability double, confirmed double, notice string")
