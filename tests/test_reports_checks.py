"""Hand-built cases for the team comparison, top-k ties, name lookup and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import reports, teams


def logs_frame(spark, rows):
    """rows: (game_id, player_id, team_id, points)"""
    full = []
    for game_id, player_id, team_id, points in rows:
        r = {c: None for c in schemas.GAME_LOG_COLUMNS}
        r.update(game_id=game_id, player_id=player_id, team_id=team_id, points=points,
                 game_date=dt.date(2024, 11, 1), matchup="AAA @ BBB", win_loss="W")
        full.append(tuple(r[c] for c in schemas.GAME_LOG_COLUMNS))
    return spark.createDataFrame(full, schemas.GAME_LOGS)


def team_list(spark):
    return spark.createDataFrame(
        [(1, "Alpha", "AAA"), (2, "Beta", "BBB"), (3, "Beta", "BBB"), (4, "Gamma", "GGG")],
        "id bigint, full_name string, abbreviation string",
    )


def test_team_stats_rounding_nulls_and_merged_names(spark):
    logs = logs_frame(
        spark,
        [
            ("g1", 10, 1, 1), ("g2", 10, 1, 0), ("g3", 11, 1, 0), ("g4", 11, 1, 0),
            ("g5", 20, 2, None), ("g6", 20, 3, None),
            ("g7", 10, 4, 5),
            ("g8", 30, None, 99), ("g9", 31, 77, 99),
        ],
    )
    got = teams.team_stats(logs, team_list(spark)).collect()
    assert [(r["team"], r["players"], r["avg_pts_per_player_game"], r["total_points"]) for r in got] == [
        ("Beta", 1, None, None),
        ("Gamma", 1, 5.0, 5),
        ("Alpha", 2, 0.3, 1),
    ]


def test_traded_player_counts_for_each_team(spark):
    logs = logs_frame(spark, [("g1", 10, 1, 4), ("g2", 10, 4, 6)])
    splits = {(r["player_id"], r["team"]): r["games_played"] for r in teams.player_team_splits(logs, team_list(spark)).collect()}
    assert splits == {(10, "Alpha"): 1, (10, "Gamma"): 1}


def test_approximate_team_stats_stay_within_five_percent(spark):
    rows = [(f"g{p}-{t}", p, t, p % 30) for t in (1, 2, 4) for p in range(1, 400 * t)]
    logs = logs_frame(spark, rows)
    exact = {r["team"]: r for r in teams.team_stats(logs, team_list(spark)).collect()}
    approx = teams.team_stats_approx(logs, team_list(spark)).collect()
    assert [r["team"] for r in approx] == [r["team"] for r in teams.team_stats(logs, team_list(spark)).collect()]
    for r in approx:
        e = exact[r["team"]]
        assert abs(r["players"] - e["players"]) <= 0.05 * e["players"]
        assert (r["avg_pts_per_player_game"], r["total_points"]) == (e["avg_pts_per_player_game"], e["total_points"])


def _base(spark, rows):
    return spark.createDataFrame(
        rows, "player_id bigint, full_name string, games_played int, pts_avg double, reb_avg double, ast_avg double, pts_consistency double"
    )


def test_top_k_ties_go_to_lower_ids_and_nulls_rank_last(spark):
    rows = [(p, f"P{p}", 50, 20.0, None if p == 1 else 5.0, 1.0, 0.2) for p in range(11, 0, -1)]
    base = _base(spark, rows).repartition(4)
    assert [r["player_id"] for r in reports.top_scorers(base).orderBy("rank").collect()] == list(range(1, 11))
    rebounders = [r["player_id"] for r in reports.top_rebounders(base).orderBy("rank").collect()]
    assert rebounders == list(range(2, 12))


def test_resolve_player_takes_the_lower_id(spark):
    # Made-up players; two share a display name.
    listed = spark.createDataFrame([(9, "Sam Ray"), (4, "Sam Ray"), (5, "Ann Lee")], "player_id bigint, full_name string")
    assert [tuple(r) for r in reports.resolve_player(listed, "Sam Ray").collect()] == [(4, "Sam Ray")]
    assert [tuple(r) for r in reports.resolve_player(listed).collect()] == [(5, "Ann Lee")]
    assert reports.resolve_player(listed, "sam ray").collect() == []


def test_opponent_splits_read_venue_and_opponent(spark):
    rows = [("g1", 10, 1, 20), ("g2", 10, 1, None), ("g3", 10, 1, 7)]
    logs = logs_frame(spark, rows)
    matchups = {"g1": "AAA vs. BBB", "g2": "AAA @ BBB", "g3": "AAA v BBB"}
    logs = logs.withColumn(
        "matchup", F.when(F.col("game_id") == "g1", matchups["g1"]).when(F.col("game_id") == "g2", matchups["g2"]).otherwise(matchups["g3"])
    )
    got = {(r["opponent"], r["venue"]): (r["games"], r["games_played"], r["pts_avg"], r["wins"])
           for r in teams.opponent_splits(logs).collect()}
    assert got == {("BBB", "home"): (1, 1, 20.0, 1), ("BBB", "away"): (1, 0, None, 1), ("BBB", None): (1, 1, 7.0, 1)}
