"""Importance resampling against a plain implementation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from courtline.llm import resampling
from courtline.llm.resampling import Interned, resample

SCHEMA = "weight int, doc_id long, text string, rank string"


def _features(text: str | None) -> tuple[int, list[str]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), words + [" ".join(pair) for pair in zip(words, words[1:])]


def _by_brute_force(docs: list[tuple], target: list[str | None]) -> set[tuple]:
    def bucket(feature: str) -> int:
        return zlib.crc32(feature.encode()) % 10_000

    s = Counter(bucket(f) for _, _, text, _ in docs for f in _features(text)[1])
    t = Counter(bucket(f) for text in target for f in _features(text)[1])
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    rows, able = [], 0
    for _, doc, text, _ in docs:
        n_words, features = _features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in map(bucket, features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= 20))
        able += n_words >= 20
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))[: able * 25 // 100]
    rank = {r[0]: i for i, r in enumerate(order, 1)}
    return {(*r[:4], rank.get(r[0])) for r in rows}


def test_draw_equals_the_plain_method(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_WORDS", 50)
    chance = random.Random(1)
    vocabulary = [f"w{k}" for k in range(60)] + ["Çédille", "ÀB", "漢字", "x_y", "It's", "5"]
    docs = [(0, k, chance.choice([" ", ", ", "\n"]).join(chance.choices(vocabulary, k=chance.randrange(130))), "") for k in range(300)]
    docs += [(0, 400, None, ""), (0, 401, "", ""), (0, 402, "!? --", ""), (0, 403, "w1 " * 5000, "")]
    target = [" ".join(chance.choices(vocabulary[:9], k=40)), None, ""]
    found = resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {tuple(r) for r in found.collect()} == _by_brute_force(docs, target)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).count() == 0
    rows = [(0, 1, "word " * 30, "")] * 8
    assert sorted(r["rank"] or 0 for r in resample(spark.createDataFrame(rows, SCHEMA), none).collect()) == [0] * 6 + [1, 2]


def test_equal_hashes_of_different_words_are_told_apart(monkeypatch):
    monkeypatch.setattr(resampling, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"aa", b"bb", b"aa", b"c", b"bb", b"aa"]
    table = Interned(grams)
    assert len(set(table.slots.tolist())) == 3 and [int(table.counts[s]) for s in table.slots] == [3, 2, 3, 1, 2, 3]
    assert [int(table.buckets[s]) for s in table.slots] == [zlib.crc32(g) % 10_000 for g in grams]
