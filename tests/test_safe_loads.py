"""Loads that must not lose or corrupt stored rows: mixed batch and stream runs, stops, and odd feed files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas
from courtline.operators import merge
from courtline.operators.conform import MissingColumnError
from courtline.plans import jobs
from courtline.sources import FeedPaths, Warehouse, read_raw_game_logs
from test_storage_jobs import landed


NULLABLE_LOGS = T.StructType([T.StructField(f.name, f.dataType) for f in schemas.GAME_LOGS.fields])


def _row(game, player, points, **more):
    return tuple({"game_id": game, "player_id": player, "points": points, **more}.get(c) for c in schemas.GAME_LOG_COLUMNS)


def test_merge_gives_the_same_rows_at_any_batch_size(spark):
    # Made-up rows with repeated and NULL keys on both sides.
    stored = spark.createDataFrame([_row("a", 1, 5), _row("a", 1, 6), _row("b", None, 7), _row("c", 3, 8)], NULLABLE_LOGS)
    batch = spark.createDataFrame([_row("a", 1, 9), _row("b", None, 10), _row("d", 4, 11), _row("d", 4, 12)], NULLABLE_LOGS)
    batch = batch.withColumn("seq", F.col("points").cast("long"))
    small, large = (
        sorted((r["game_id"], r["player_id"] or 0, r["points"]) for r in merge.upsert_game_logs(stored, batch, n).collect()) for n in (100, None)
    )
    assert small == large == [("a", 1, 9), ("a", 1, 9), ("b", 0, 7), ("b", 0, 10), ("c", 3, 8), ("d", 4, 12)]


def test_a_stopped_refresh_leaves_every_table_complete(spark, scratch, landed):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    feeds = FeedPaths(landed)
    jobs.daily_refresh(spark, feeds, wh, run_tag="first")
    rows = {t: wh.rows(t) for t in schemas.STORED_TABLES}
    for step in jobs.DAILY_STEPS:

        def stop(event, step=step):
            if event == f"start:{step}":
                raise KeyboardInterrupt(event)

        with pytest.raises(KeyboardInterrupt):
            jobs.daily_refresh(spark, feeds, wh, run_tag=f"stopped-{step}", on_event=stop)
        assert {t: wh.rows(t) for t in schemas.STORED_TABLES} == rows
    assert wh.unused_folders("game_logs")
    assert not any(wh.current("game_logs").location.endswith(f.rsplit("/", 1)[1]) for f in wh.unused_folders("game_logs"))


def test_csv_columns_are_bound_by_name(spark, scratch, landed):
    raw = FeedPaths(landed).game_logs(spark)
    path = os.path.join(scratch, "reordered")
    raw.select(sorted(raw.columns, reverse=True)).coalesce(1).write.option("header", "true").csv(path)
    read = read_raw_game_logs(spark, path, "csv")
    assert sorted(read.select("Game_ID", "PTS", "seq").collect()) == sorted(raw.select("Game_ID", "PTS", "seq").collect())


def test_one_file_without_points_stops_the_load(spark, scratch, landed):
    raw = FeedPaths(landed).game_logs(spark)
    raw.limit(3).drop("PTS").coalesce(1).write.mode("append").parquet(os.path.join(landed, "raw_game_logs.parquet"))
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    with pytest.raises(MissingColumnError, match="PTS"):
        jobs.daily_refresh(spark, FeedPaths(landed), wh)
    assert not wh.exists("game_logs")
