"""The search for similar players against a plain comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from courtline.operators.similarity import TILE_PLAYERS, similar_players, tiled

BASE = "player_id long, full_name string, pts_avg double, reb_avg double, ast_avg double"


def _crowd(players: int) -> list[tuple]:
    """Made-up players: most lie close together, a few far off, some have equal averages."""
    chance = random.Random(5)
    rows = [(i, f"p{i}", *(round(chance.gauss(10, 0.05), 3) for _ in range(3))) for i in range(players)]
    rows += [(players + i, "far", 40.0 + i, 0.0, 30.0) for i in range(3)]
    return rows + [(2 * players + i, "same", 10.0, 10.0, 10.0) for i in range(9)]


def _spread(values: list[float]) -> float:
    mean = sum(values) / len(values)
    return (sum((v - mean) ** 2 for v in values) / (len(values) - 1)) ** 0.5


@pytest.mark.parametrize("flat", [False, True])
def test_neighbours_in_a_crowd_equal_a_comparison_of_all_pairs(spark, flat):
    rows = [(i, name, a, b, 1.0 if flat else c) for i, name, a, b, c in _crowd(1500)]
    found = {(r["player_id"], r["rank"]): (r["similar_id"], r["similar_name"], round(r["distance"], 9)) for r in similar_players(spark.createDataFrame(rows, BASE)).collect()}
    assert len(found) == 5 * len(rows)
    scales = [1 / (1000 * s) if (s := _spread([r[i] for r in rows])) > 1e-9 else 0.0 for i in (2, 3, 4)]
    whole = {r[0]: [round(v * 1000) for v in r[2:]] for r in rows}
    names = {r[0]: r[1] for r in rows}
    for player in [*range(0, 1500, 25), *range(1500, 1503), *range(3000, 3009)]:
        own = whole[player]
        near = sorted((sum(((a - b) * s) ** 2 for a, b, s in zip(own, place, scales)) ** 0.5, other) for other, place in whole.items() if other != player)
        expected = [(other, names[other], round(distance, 9)) for distance, other in near[:5]]
        assert [found[player, rank] for rank in range(1, 6)] == expected


def test_tiles_stay_small_where_players_crowd(spark):
    rows = [(i, *(round(v * 1000) for v in averages)) for i, _, *averages in _crowd(8 * TILE_PLAYERS)]
    points = spark.createDataFrame(rows, "player_id long, m0 long, m1 long, m2 long")
    sizes = Counter((r["t0"], r["t1"], r["t2"]) for r in tiled(points, len(rows), [0, 1, 2]).collect())
    assert sum(sizes.values()) == len(rows) and max(sizes.values()) < 2 * TILE_PLAYERS


def test_few_or_no_players(spark):
    rows = [(1, "a", 1.0, 2.0, 3.0), (2, "b", 2.0, 2.0, 3.0), (3, "c", None, 2.0, 3.0)]
    assert {(r["player_id"], r["similar_id"]) for r in similar_players(spark.createDataFrame(rows, BASE)).collect()} == {(1, 2), (2, 1)}
    assert similar_players(spark.createDataFrame(rows[:1], BASE)).count() == similar_players(spark.createDataFrame([], BASE)).count() == 0
