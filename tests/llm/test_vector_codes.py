"""Vector codes against a plain implementation of the same integer arithmetic."""

from __future__ import annotations

import math
import random

import pytest

from courtline.llm.vector_codes import compress_vectors

SCHEMA = "label int, vec_id long, embedding array<float>, entry int, part string"


def _by_brute_force(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list[tuple], list]:
    kept = [(i, label, v) for label, i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][2]) // parts
    cut = [(i, label, [[math.floor(4096 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)]) for i, label, v in kept]
    first = sorted(cut, key=lambda r: (r[0], r[2]))[:entries]
    books = [[r[2][p] for r in first] for p in range(parts)]

    def nearest(p: int, part: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups: dict[int, list] = {}
            for _, _, codes in cut:
                groups.setdefault(nearest(p, codes[p])[1], []).append(codes[p])
            books[p] = [
                [sum(column) // len(groups[k]) for column in zip(*groups[k])] if k in groups else e for k, e in enumerate(books[p])
            ]
    found = []
    for i, label, codes in cut:
        best = [nearest(p, codes[p]) for p in range(parts)]
        found.append((i, label, [k for _, k in best], sum(d for d, _ in best)))
    return found, books


def _vectors(n: int, size: int) -> list[tuple]:
    chance = random.Random(5)
    centres = [[chance.gauss(0, 1) for _ in range(size)] for _ in range(7)]
    rows = []
    for i in range(n):
        values = [float(round(c + chance.gauss(0, 0.3), 3)) for c in chance.choice(centres)]
        rows.append((chance.choice([None, 1, 2]), i * 3 - 20, values, 9, "x"))
    return rows


@pytest.mark.parametrize("scale", [1, 2**17])
def test_codes_equal_the_plain_method(spark, scale):
    # Halves and quarters are exact as 32-bit floats at either scale.
    rows = [(label, i, [round(x * 8) / 8 * scale for x in v], *rest) for label, i, v, *rest in _vectors(300, 12)]
    rows += [(1, 900, None, 0, ""), (1, 901, [None] * 12, 0, ""), (1, 902, [float("nan")] * 12, 0, ""), (None, 903, [math.inf] + [0.0] * 11, 0, "")]
    rows += [rows[4], rows[4]] + [(1, 1000 + k, [0.5 * scale] * 12, 0, "many copies") for k in range(200)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=4, entries=6, rounds=3)
    want, want_books = _by_brute_force(rows, 4, 6, 3)
    assert books == want_books
    def key(row: tuple) -> tuple:
        return row[0], str(row[1])

    assert sorted(((r["id"], r["label"], r["entries"], r["error"]) for r in coded.collect()), key=key) == sorted(want, key=key)


def test_few_or_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books == [[]] * 8
    coded, books = compress_vectors(spark.createDataFrame([(None, 5, [0.5] * 8, 0, "")], SCHEMA))
    assert [tuple(r) for r in coded.collect()] == [(5, None, [0] * 8, 0)] and books == [[[2048]]] * 8


def test_vectors_that_cannot_be_cut_evenly_stop_the_job(spark):
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, 1, [0.5] * 9, 0, "")], SCHEMA))
