"""The table-writing jobs run over a data folder, each into a fresh warehouse.

Each function reads the landed feeds and the previous ``stored_game_logs``
from ``data_dir``, writes its tables into a new warehouse folder under the
shared folder the session names in ``spark.checkpoint.dir`` (or under
``warehouse`` when given), and returns what the job reports or the table it
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline import schemas
from courtline.operators import conform, deliveries, replay
from courtline.plans import jobs, stored
from courtline.session import scratch_location
from courtline.sources import FeedPaths, Warehouse


def _warehouse(spark: SparkSession, purpose: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or scratch_location(spark, purpose))


def load_reference_data(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = _warehouse(spark, "load_reference_data", warehouse)
    return jobs.load_reference_data(spark, FeedPaths(data_dir), wh)


def load_game_logs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the landed feed into the previous game_logs; returns the new table."""
    feeds = FeedPaths(data_dir)
    wh = _warehouse(spark, "load_game_logs", warehouse)
    jobs.load_game_logs(spark, feeds, wh, stored=feeds.stored(spark))
    return wh.read("game_logs", schemas.GAME_LOGS)


def load_audit(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows loaded, backfilled and written by one ingestion run."""
    feeds = FeedPaths(data_dir)
    wh = _warehouse(spark, "load_audit", warehouse)
    return jobs.load_game_logs(spark, feeds, wh, stored=feeds.stored(spark)).to_frame(spark)


def compute_metrics(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = _warehouse(spark, "compute_metrics", warehouse)
    return jobs.compute_metrics(spark, wh, FeedPaths(data_dir).stored(spark))


def player_outliers(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Label every player with 10+ scored games; writes player_outliers and returns it."""
    wh = _warehouse(spark, "player_outliers", warehouse)
    jobs.detect_outliers(spark, wh, FeedPaths(data_dir).stored(spark))
    return wh.read("player_outliers", schemas.PLAYER_OUTLIERS)


def incremental_metrics_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rolling stats of the stored logs, then refreshed for the players the feed touches."""
    feeds = FeedPaths(data_dir)
    wh = _warehouse(spark, "incremental_metrics_refresh", warehouse)
    previous = feeds.stored(spark)
    jobs.compute_metrics(spark, wh, previous, tag="before")
    jobs.load_game_logs(spark, feeds, wh, stored=previous, tag="merged")
    touched = conform.roster_semi_join(conform.conform_game_logs(feeds.game_logs(spark)), feeds.players(spark))
    jobs.incremental_rolling_refresh(wh, wh.read("game_logs", schemas.GAME_LOGS), touched, tag="refreshed")
    return wh.read("player_rolling_stats", schemas.PLAYER_ROLLING_STATS)


def create_tables(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Declare the six tables in a warehouse that already holds teams and players.

    The reference lists are loaded first (without emptying game_logs), so the
    result shows both outcomes: existing tables kept, absent ones created.
    """
    wh = _warehouse(spark, "create_tables", warehouse)
    jobs.load_reference_data(spark, FeedPaths(data_dir), wh, cascade=False)
    return jobs.create_tables(spark, wh)


def dashboard_snapshot(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    feeds = FeedPaths(data_dir)
    wh = _warehouse(spark, "dashboard_snapshot", warehouse)
    return jobs.dashboard_snapshot(spark, wh, feeds.stored(spark), feeds.players(spark), feeds.teams(spark))


def daily_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = _warehouse(spark, "daily_refresh", warehouse)
    return jobs.daily_refresh(spark, FeedPaths(data_dir), wh)


def load_season(spark: SparkSession, data_dir: str, season: str = "2024-25", warehouse: str | None = None) -> DataFrame:
    """Merge one season's deliveries into the previous game_logs and leave the others; returns the new table."""
    feeds = FeedPaths(data_dir)
    wh = _warehouse(spark, "load_season", warehouse)
    jobs.load_game_logs(spark, feeds, wh, stored=feeds.stored(spark), season=season)
    return wh.read("game_logs", schemas.GAME_LOGS)


def stale_stats(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the feed, then list the stored values that the latest deliveries contradict."""
    delivered = conform.roster_semi_join(conform.conform_game_logs(FeedPaths(data_dir).game_logs(spark)), FeedPaths(data_dir).players(spark))
    return deliveries.stale_stats(load_game_logs(spark, data_dir, warehouse), delivered)


def quarantine_box_scores(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Split the feed into sound deliveries and quarantined ones; returns the rules these break."""
    return jobs.quarantine_box_scores(spark, FeedPaths(data_dir), _warehouse(spark, "quarantine", warehouse))


def replay_daily_runs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the history of published labels from what had landed each morning; writes player_label_history and returns it."""
    feeds = FeedPaths(data_dir)
    wh = _warehouse(spark, "label_history", warehouse)
    history = replay.label_history(feeds.game_logs(spark), feeds.players(spark))
    wh.write("player_label_history", history)
    return wh.read("player_label_history", history.schema)


def label_changes_after_load(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Players whose hot/cold label changes when the landed feed is loaded."""
    feeds = FeedPaths(data_dir)
    wh = _warehouse(spark, "label_changes", warehouse)
    return jobs.label_changes_after_load(spark, feeds, wh, stored=feeds.stored(spark))


def warehouse_reports(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The daily refresh, then every dashboard report from the tables it stored."""
    wh = _warehouse(spark, "warehouse_reports", warehouse)
    jobs.daily_refresh(spark, FeedPaths(data_dir), wh)
    return stored.report_lines(wh)
