"""Loads that report what they changed, reports from stored tables, and sums that follow corrections."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import conform
from courtline.plans import jobs, runs, stored
from courtline.sources import FeedPaths, Warehouse
from tests.oracle import assert_same


def _logs(spark, rows: list[tuple]):
    """Game logs with (game_id, player_id, game_date, points, minutes) set and everything else NULL."""
    given = ("game_id", "player_id", "game_date", "points", "minutes")
    frame = spark.createDataFrame(rows, "game_id string, player_id long, game_date string, points int, minutes double")
    types = {f.name: f.dataType for f in schemas.GAME_LOGS.fields}
    return frame.select(*[(F.col(c) if c in given else F.lit(None)).cast(types[c]).alias(c) for c in types])


def test_season_load_and_label_changes_match_reference_sql(spark, small_dir, scratch):
    assert_same(runs.load_season(spark, small_dir, warehouse=f"{scratch}/season"), jobs.LOAD_SEASON_SQL, small_dir)
    assert_same(runs.label_changes_after_load(spark, small_dir, warehouse=f"{scratch}/labels"), jobs.LABEL_CHANGES_AFTER_LOAD_SQL, small_dir)
    wh = Warehouse(spark, f"{scratch}/labels")
    assert wh.rows("player_rolling_stats") == wh.rows("game_logs") and wh.rows("player_outliers") > 0


def test_a_repeated_date_leaves_all_three_metric_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("game_logs", _logs(spark, [("a", 1, "2024-11-01", 3, 1.0)]))
    jobs.refresh_metrics_and_labels(spark, wh, tag="first")
    wh.write("game_logs", _logs(spark, [("a", 1, "2024-11-01", 3, 1.0), ("b", 1, "2024-11-01", 4, 1.0)]))
    with pytest.raises(Exception, match="rolling key violated"):
        jobs.refresh_metrics_and_labels(spark, wh, tag="second")
    assert {wh.tag(t) for t in ("player_rolling_stats", "player_season_summary", "player_outliers")} == {"first"}


def test_reports_come_from_the_stored_tables(spark, small_dir, scratch):
    lines = {(r["report"], r["rank"]): r for r in runs.warehouse_reports(spark, small_dir, warehouse=scratch).collect()}
    wh = Warehouse(spark, scratch)
    for rank, row in enumerate(stored.hot_cold_report(wh).collect(), 1):
        assert (lines["hot_cold_report", rank]["player_id"], lines["hot_cold_report", rank]["value"]) == (row["player_id"], row["pts_zscore"])
    for row in stored.top_scorers(wh).collect():
        assert (lines["top_scorers", row["rank"]]["name"], lines["top_scorers", row["rank"]]["value"]) == (row["full_name"], row["pts_avg"])
    for rank, row in enumerate(stored.team_stats(wh).collect(), 1):
        assert lines["team_stats", rank]["name"] == row["team"]


def test_feed_in_a_folder_with_a_space_and_a_file_without_a_column(spark, tiny_dir, scratch):
    folder = f"{scratch}/my feed"
    os.mkdir(folder)
    for table in ("raw_teams", "raw_players"):
        shutil.copy(f"{tiny_dir}/{table}.parquet", folder)
    raw = FeedPaths(tiny_dir).game_logs(spark)
    raw.limit(50).coalesce(1).write.parquet(f"{folder}/raw_game_logs.parquet")
    # A file whose points are all NULL is complete; one that lacks the column isn't.
    raw.limit(5).withColumn("PTS", F.lit(None).cast("int")).coalesce(1).write.mode("append").parquet(f"{folder}/raw_game_logs.parquet")
    assert conform.validate_feed(FeedPaths(folder).game_logs(spark)) == 55
    raw.limit(5).drop("PTS").coalesce(1).write.mode("append").parquet(f"{folder}/raw_game_logs.parquet")
    with pytest.raises(conform.MissingColumnError, match="PTS"):
        conform.validate_feed(FeedPaths(folder).game_logs(spark))
