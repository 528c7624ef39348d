"""Table store commits, failing checks, daily-run restarts and the ingestion stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.plans import jobs
from courtline.sources import FeedPaths, Warehouse
from courtline.sources.warehouse import IntegrityError
from courtline.streaming import audit as audit_stream

RAW_COLUMNS = [f.name for f in schemas.RAW_GAME_LOGS.fields]


def test_uncommitted_versions_are_invisible(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("t", spark.range(3).toDF("x"), tag="one")
    # A writer that stopped after its files but before its commit.
    spark.range(10).toDF("x").write.parquet(os.path.join(scratch, "t", "v0000000099-stopped"))
    with open(os.path.join(scratch, "t", "_commits", "0000000002.json"), "w") as fh:
        fh.write('{"location": ')  # cut short, as by a crash
    assert wh.read("t").count() == 3
    assert wh.tag("t") == "one"
    wh.write("t", spark.range(5).toDF("x"), tag="two")
    assert (wh.read("t").count(), wh.tag("t"), wh.rows("t")) == (5, "two", 5)


def test_failed_check_keeps_previous_contents(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("t", spark.range(3).toDF("x"))
    with pytest.raises(IntegrityError):
        wh.write("t", spark.range(10).toDF("x"), checks={"big": F.col("x") > 7})
    assert wh.read("t").count() == 3


def _logs(spark, rows):
    out = []
    for game_id, player, date in rows:
        r = {c: None for c in schemas.GAME_LOG_COLUMNS}
        r.update(game_id=game_id, player_id=player, team_id=1, game_date=date, points=10)
        out.append(tuple(r[c] for c in schemas.GAME_LOG_COLUMNS))
    return spark.createDataFrame(out, schemas.GAME_LOGS)


def test_metrics_job_writes_nothing_on_a_repeated_date(spark, scratch):
    wh = Warehouse(spark, scratch)
    good = _logs(spark, [("a", 1, dt.date(2024, 11, 1)), ("b", 1, dt.date(2024, 11, 3))])
    jobs.compute_metrics(spark, wh, good, tag="good")
    bad = _logs(spark, [("a", 1, dt.date(2024, 11, 1)), ("b", 1, dt.date(2024, 11, 1))])
    with pytest.raises(IntegrityError):
        jobs.compute_metrics(spark, wh, bad, tag="bad")
    assert wh.tag("player_rolling_stats") == "good"
    assert wh.tag("player_season_summary") == "good"


# --- a small landed feed -------------------------------------------------------------------


def raw_row(seq, player, game, day, pts, team=1, fetched_day=None):
    """A made-up delivery of one player's line."""
    row = {c: None for c in RAW_COLUMNS}
    date = dt.date(2024, 10, 22) + dt.timedelta(days=day)
    row.update(
        SEASON_ID="22024", Player_ID=player, Game_ID=f"00224{game:05d}", Team_ID=team,
        GAME_DATE=date.strftime("%b %d, %Y").upper(), MATCHUP="AAA vs. BBB", WL="W", MIN="30",
        PTS=pts, REB=4, AST=2, STL=1, BLK=0, TOV=1, FGM=4, FGA=9, FG3M=1, FG3A=3, FTM=1, FTA=2,
        PLUS_MINUS=3, season="2024-25", seq=seq,
        fetched_at=dt.datetime.combine(date + dt.timedelta(days=fetched_day or 1), dt.time(9)),
    )
    return tuple(row[c] for c in RAW_COLUMNS)


def feed_rows():
    rows = []
    seq = 0
    for game in range(14):
        for player in (1, 2, 3):
            seq += 1
            rows.append(raw_row(seq, player, game, 2 * game, 8 + (game * player) % 11, team=None if player == 3 else 1))
    # corrections and a late first delivery
    rows.append(raw_row(100, 1, 3, 6, 40, fetched_day=5))
    rows.append(raw_row(101, 2, 20, 40, 12, fetched_day=30))
    rows.append(rows[0])
    return rows


@pytest.fixture
def landed(spark, scratch):
    root = os.path.join(scratch, "feed")
    raw = spark.createDataFrame(feed_rows(), schemas.RAW_GAME_LOGS)
    raw.write.parquet(os.path.join(root, "raw_game_logs.parquet"))
    spark.createDataFrame(  # made-up teams
        [(1, "Alpha", "AAA", "A", "Aville", None, None), (2, "Beta", "BBB", "B", "Bville", None, None)],
        schemas.RAW_TEAMS,
    ).write.parquet(os.path.join(root, "raw_teams.parquet"))
    # Made-up teams and players for the test.
    spark.createDataFrame(
        [(1, "Ann Lee", "Ann", "Lee", True), (2, "Bo Ray", "Bo", "Ray", True), (3, "Cy Dunn", "Cy", "Dunn", True),
         (4, "Di Fox", "Di", "Fox", False)],
        schemas.RAW_PLAYERS,
    ).write.parquet(os.path.join(root, "raw_players.parquet"))
    spark.createDataFrame([], schemas.GAME_LOGS).write.parquet(os.path.join(root, "stored_game_logs.parquet"))
    return root


def test_daily_refresh_restarts_and_reruns_without_change(spark, scratch, landed):
    feeds = FeedPaths(landed)
    clean = jobs.daily_refresh(spark, feeds, Warehouse(spark, os.path.join(scratch, "clean"))).collect()

    root = os.path.join(scratch, "stopped")

    def stop(event):
        if event == "done:game_logs":
            raise KeyboardInterrupt(event)

    with pytest.raises(KeyboardInterrupt):
        jobs.daily_refresh(spark, feeds, Warehouse(spark, root), on_event=stop)
    wh = Warehouse(spark, root)
    assert wh.exists("game_logs") and not wh.exists("player_outliers")
    resumed = jobs.daily_refresh(spark, feeds, wh).collect()
    assert resumed == clean
    commits = {t: wh.current(t) for t in schemas.STORED_TABLES}
    assert jobs.daily_refresh(spark, feeds, wh).collect() == clean
    assert {t: wh.current(t) for t in schemas.STORED_TABLES} == commits
    assert sorted(wh.read("game_logs", schemas.GAME_LOGS).collect()) == sorted(
        Warehouse(spark, os.path.join(scratch, "clean")).read("game_logs", schemas.GAME_LOGS).collect()
    )


def test_refreshing_dimensions_empties_game_logs_only(spark, scratch, landed):
    feeds = FeedPaths(landed)
    wh = Warehouse(spark, scratch)
    jobs.daily_refresh(spark, feeds, wh)
    derived = {t: wh.current(t) for t in ("player_rolling_stats", "player_season_summary", "player_outliers")}
    assert wh.rows("game_logs") > 0
    counts = {r["table_name"]: r["rows"] for r in jobs.load_reference_data(spark, feeds, wh).collect()}
    assert counts == {"teams": 2, "players": 4}
    assert wh.rows("game_logs") == 0 and wh.read("game_logs").count() == 0
    assert {t: wh.current(t) for t in derived} == derived
    jobs.load_reference_data(spark, feeds, wh, cascade=False)
    assert wh.rows("game_logs") == 0


def test_audit_stream_equals_the_batch_report(spark, scratch, landed):
    feeds = FeedPaths(landed)
    raw = feeds.game_logs(spark)
    landing = os.path.join(scratch, "landing")
    for i in range(3):
        raw.where(f"seq % 3 = {i}").coalesce(1).write.mode("append").parquet(landing)
    audit, checkpoint = os.path.join(scratch, "audit"), os.path.join(scratch, "cp")
    for _ in range(2):  # a second run finds nothing new and changes nothing
        audit_stream.run_audit_stream(spark, landing, audit, checkpoint, files_per_batch=1)
    got = audit_stream.current_audit(spark, audit).collect()
    assert got == audit_stream.load_audit_by_day(raw).collect()
    late = sum(r["late_rows"] for r in got)
    repeats = sum(r["repeat_rows"] for r in got)
    assert (late, repeats) == (2, 1)


def test_landing_day_is_the_utc_day_in_any_session_zone(spark):
    raw = spark.createDataFrame([raw_row(1, 1, 0, 0, 10)], schemas.RAW_GAME_LOGS).withColumn(
        "fetched_at", F.lit("2024-10-23 23:30:00").cast("timestamp")
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            fixed = raw.withColumn("fetched_at", F.lit("2024-10-23 23:30:00").cast("timestamp"))
            spark.conf.set("spark.sql.session.timeZone", other)
            (row,) = audit_stream.landed_rows(fixed).collect()
            assert row["day"] == dt.date(2024, 10, 23), other
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_game_logs_write_stops_on_unknown_references(spark, scratch):
    wh = Warehouse(spark, scratch)
    logs = _logs(spark, [("a", 1, dt.date(2024, 11, 1)), ("b", 7, dt.date(2024, 11, 1))])
    teams = spark.createDataFrame([(1, "AAA")], "id bigint, abbreviation string")
    players = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(IntegrityError, match="unknown_player"):
        wh.write(
            "game_logs", jobs.filled_game_logs(logs, teams, players), "t",
            columns=schemas.GAME_LOG_COLUMNS, checks=jobs.game_log_checks(check_players=True),
        )
    unknown_team = logs.withColumn("team_id", F.lit(99).cast("long"))
    with pytest.raises(IntegrityError, match="unknown_team"):
        wh.write(
            "game_logs", jobs.filled_game_logs(unknown_team, teams), "t",
            columns=schemas.GAME_LOG_COLUMNS, checks=jobs.game_log_checks(),
        )
    assert not wh.exists("game_logs")
