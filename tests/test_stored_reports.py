"""What users read back: reports over stored tables, one-season loads, rest and minutes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from courtline import __main__ as command
from courtline import schemas
from courtline.operators import metrics, outliers, reports, workload
from courtline.plans import jobs, stored
from courtline.sources import FeedPaths, Warehouse
from test_storage_jobs import landed

LOGS = T.StructType([T.StructField(f.name, f.dataType) for f in schemas.GAME_LOGS.fields])


def _logs(spark, games):
    """Made-up games: (player, day of January 2025 or None, points, minutes)."""
    rows = []
    for number, (player, day, points, minutes) in enumerate(games):
        date = day and dt.date(2025, 1, day)
        known = {"game_id": f"g{number}", "player_id": player, "game_date": date, "points": points, "minutes": minutes}
        rows.append(tuple(known.get(c) for c in LOGS.names))
    return spark.createDataFrame(rows, LOGS)


def test_scoring_by_rest(spark):
    games = [(1, 1, 99, 1.0), (1, 2, 10, 1.0), (1, 2, 13, 1.0), (1, 5, 20, 1.0), (1, 6, None, 1.0), (1, 7, 11, 1.0), (1, None, 50, 1.0)]
    found = workload.rest_day_splits(_logs(spark, games + [(2, None, 7, 1.0), (3, 4, 8, 1.0)])).collect()
    assert sorted(map(tuple, found)) == [(1, 3, 11.333, 1, 20.0), (2, 0, None, 0, None), (3, 0, None, 0, None)]


def test_minutes_over_calendar_days(spark):
    games = [(1, 1, 0, 30.0), (1, 7, 0, 20.0), (1, 8, 0, 10.0), (1, 8, 0, float("nan")), (1, 15, 0, None), (1, None, 0, 5.0), (2, 8, 0, None)]
    found = {r["game_id"]: (r["minutes_7d"], r["minutes_14d"]) for r in workload.minutes_load(_logs(spark, games)).collect()}
    assert found == {
        "g0": (30.0, 30.0), "g1": (50.0, 50.0), "g2": (30.0, 60.0), "g3": (30.0, 60.0),
        "g4": (None, 30.0), "g5": (None, None), "g6": (None, None),
    }


def test_reports_show_what_the_refresh_stored(spark, scratch, landed):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.daily_refresh(spark, FeedPaths(landed), wh)
    logs, players = wh.read("game_logs", schemas.GAME_LOGS), wh.read("players", schemas.PLAYERS)
    computed = {
        "player_rolling_stats": metrics.rolling_stats(logs),
        "player_season_summary": metrics.season_summary(logs),
        "player_outliers": outliers.player_outliers(logs),
    }
    for table, fresh in computed.items():
        assert sorted(wh.read(table, schemas.STORED_TABLES[table]).select(fresh.columns).collect()) == sorted(fresh.collect())
    assert stored.hot_cold_report(wh).collect() == reports.hot_cold_report(computed["player_outliers"], players).collect()
    assert stored.player_trend(wh, 2).collect() == reports.player_trend(logs, 2).collect()
    assert stored.player_trend(wh).collect() == reports.player_trend(logs).collect()
    assert [r["full_name"] for r in stored.player_list(wh).collect()] == ["Ann Lee", "Bo Ray", "Cy Dunn"]
    assert {r["team"] for r in stored.team_stats(wh).collect()} == {"Alpha"}
    for name, report in command.STORED_REPORTS.items():
        assert report(wh).count() >= 0, name


def test_a_load_may_take_one_season(spark, scratch, landed):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    assert jobs.load_game_logs(spark, FeedPaths(landed), wh, season="2023-24").rows_loaded == 0
    report = jobs.load_game_logs(spark, FeedPaths(landed), wh, season="2024-25")
    assert (report.rows_loaded, report.rows_written) == (45, 43)
