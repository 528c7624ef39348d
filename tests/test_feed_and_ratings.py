"""Quarantined deliveries, defence ratings and lasting changes of scoring, on small made-up games."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas
from courtline.operators import conform, deliveries, merge, outliers, ratings, replay, shifts
from courtline.plans import jobs, runs
from courtline.sources import FeedPaths, Warehouse

LOGS = T.StructType([T.StructField(f.name, f.dataType) for f in schemas.GAME_LOGS.fields])


def stored(spark, rows):
    names = ("game_id", "player_id", "game_date", "matchup", "points")
    known = [dict(zip(names, row)) for row in rows]
    return spark.createDataFrame([tuple(row.get(c) for c in LOGS.names) for row in known], LOGS)


def test_quarantine_keeps_every_delivery_and_accepts_no_bad_one(spark, small_dir, scratch):
    feeds, wh = FeedPaths(small_dir), Warehouse(spark, scratch)
    jobs.quarantine_box_scores(spark, feeds, wh)
    raw = feeds.game_logs(spark)
    accepted, held = (wh.read(name, raw.schema) for name in ("accepted_box_scores", "quarantined_box_scores"))
    assert accepted.columns == raw.columns
    assert raw.exceptAll(accepted.unionByName(held)).isEmpty() and accepted.count() + held.count() == raw.count()
    again = deliveries.with_broken_rules(accepted, deliveries.two_result_sides(accepted))
    assert again.where("size(broken_rules) > 0").isEmpty()


def least_squares(rows):
    """Effects of the defences by a dense solver: one column for each player, one for each defence and its penalty."""
    players, teams = (sorted({row[k] for row in rows}) for k in (0, 1))
    left = np.zeros((len(rows) + len(teams), len(players) + len(teams)))
    right = np.zeros(len(left))
    for k, (player, team, points) in enumerate(rows):
        left[k, players.index(player)] = left[k, len(players) + teams.index(team)] = 1
        right[k] = points
    left[len(rows) :, len(players) :] = np.eye(len(teams))
    return dict(zip(teams, np.linalg.lstsq(left, right, rcond=None)[0][len(players) :]))


def test_defence_ratings_equal_a_dense_solution(spark):
    chance = random.Random(3)
    games = [(f"g{k}", chance.randrange(9), dt.date(2024, 1 + 11 * (k % 2), 1 + k % 28), f"AAA @ {chance.choice('BCDEF') * 3}", chance.randrange(40)) for k in range(200)]
    odd = [("x1", 1, None, "AAA @ BBB", 9), ("x2", 1, dt.date(2024, 1, 1), "AAA  BBB", 9), ("x3", 1, dt.date(2024, 1, 1), "AAA @ BBB", None), ("x4", 1, dt.date(2024, 1, 1), None, 9)]
    by_season = defaultdict(list)
    for _, player, date, matchup, points in games:
        by_season["2023-24" if date.month == 1 else "2024-25"].append((player, matchup[-3:], points))
    found = ratings.defence_ratings(stored(spark, games + odd)).collect()
    assert len(found) == 10
    for row in found:
        season = by_season[row["season"]]
        own = [points for _, team, points in season if team == row["team"]]
        assert (row["player_games"], row["pts_allowed"]) == (len(own), pytest.approx(np.mean(own)))
        assert row["adj_pts_allowed"] == pytest.approx(np.mean([p for *_, p in season]) + least_squares(season)[row["team"]])
    assert ratings.defence_ratings(stored(spark, odd)).isEmpty()


def test_scoring_shifts(spark):
    careers = {
        1: [10] * 12 + [20] * 15,  # one clean change
        2: [7] * 25,  # none: every split is as good, so the earliest one stands
        3: [5] * 10 + [9] * 5 + [5] * 10,  # two splits that are exactly as good
        4: [1] * 19,  # too few games
        5: [0] * 3 + [30] * 22,  # the best place leaves too few games before it
    }
    day = dt.date(2024, 1, 1)
    games = [(f"g{k:02}", player, day + dt.timedelta(k), None, points) for player, career in careers.items() for k, points in enumerate(career)]
    found = {row["player_id"]: tuple(row)[1:] for row in shifts.scoring_shifts(stored(spark, games + [("n", 4, day, None, None)])).collect()}
    assert sorted(found) == [1, 2, 3, 5]
    assert found[1] == (day + dt.timedelta(12), 12, 15, 10.0, 20.0, 1.0)
    assert found[2] == (day + dt.timedelta(10), 10, 15, 7.0, 7.0, None)
    assert found[3][:3] == (day + dt.timedelta(10), 10, 15)
    assert found[5][:3] == (day + dt.timedelta(10), 10, 15)


def test_label_history_equals_the_runs_it_replays(spark, tiny_dir, scratch):
    feeds = FeedPaths(tiny_dir)
    feed, players = feeds.game_logs(spark), feeds.players(spark)
    history = [tuple(row) for row in runs.replay_daily_runs(spark, tiny_dir, warehouse=scratch).orderBy("run_date").collect()]
    assert history
    last = max(date for date, *_ in history)
    for run in (dt.date(2023, 12, 1), dt.date(2024, 3, 5), dt.date(2024, 12, 24), dt.date(2025, 2, 2), last, dt.date(2026, 1, 1)):
        landed = feed.where(F.col("fetched_at") < F.lit(f"{run} 09:00:00").cast("timestamp"))
        batch = conform.roster_semi_join(conform.conform_game_logs(landed), players)
        logs = merge.upsert_game_logs(spark.createDataFrame([], LOGS), batch)
        published = {row["player_id"]: row["status"] for row in outliers.player_outliers(logs).collect()}
        replayed = {player: status for date, player, status, _ in history if date <= run}
        assert {player: status for player, status in replayed.items() if status} == published


def test_label_history_forgets_players_whose_games_are_corrected_away(spark):
    landed = [(1, f"g{k:02}", f"JAN {k + 1}, 2024", k, k, dt.datetime(2024, 1, k + 2, 8, 59)) for k in range(10)]
    landed += [(1, "g03", "JAN 4, 2024", None, 50, dt.datetime(2024, 1, 20, 9)), (1, "g03", "JAN 4, 2024", 3, 51, dt.datetime(2024, 1, 25))]
    feed = spark.createDataFrame(landed, "Player_ID long, Game_ID string, GAME_DATE string, PTS int, seq long, fetched_at timestamp")
    players = spark.createDataFrame([(1, "A B", True)], "id long, full_name string, is_active boolean")
    found = [(row["run_date"].day, row["status"]) for row in replay.label_history(feed, players).orderBy("run_date").collect()]
    assert found == [(11, "normal"), (21, None), (25, "normal")]
