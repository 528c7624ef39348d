"""Reports over a warehouse's own tables: what the last refresh, load or stream stored.

Each function takes the warehouse and returns the report in its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import outliers, reports, teams
from courtline.sources import Warehouse


def _table(wh: Warehouse, name: str) -> DataFrame:
    return wh.read(name, schemas.STORED_TABLES[name])


def leaderboard_base(wh: Warehouse) -> DataFrame:
    return reports.leaderboard_base(_table(wh, "player_season_summary"), _table(wh, "players"))


def top_scorers(wh: Warehouse) -> DataFrame:
    return reports.top_scorers(leaderboard_base(wh)).orderBy("rank")


def top_rebounders(wh: Warehouse) -> DataFrame:
    return reports.top_rebounders(leaderboard_base(wh)).orderBy("rank")


def top_playmakers(wh: Warehouse) -> DataFrame:
    return reports.top_playmakers(leaderboard_base(wh)).orderBy("rank")


def most_consistent(wh: Warehouse) -> DataFrame:
    return reports.most_consistent(leaderboard_base(wh)).orderBy("rank")


def player_list(wh: Warehouse) -> DataFrame:
    return reports.player_list(_table(wh, "game_logs"), _table(wh, "players"))


def player_trend(wh: Warehouse, player_id: int | None = None) -> DataFrame:
    """A player's points and rolling means by date; the smallest stored id if none is given."""
    rolling = _table(wh, "player_rolling_stats")
    wanted = rolling.select(F.min("player_id")).scalar() if player_id is None else F.lit(player_id).cast("long")
    return rolling.where(F.col("player_id") == wanted).select("game_date", "points", "pts_roll5", "pts_roll10").orderBy("game_date")


def hot_cold_report(wh: Warehouse) -> DataFrame:
    return reports.hot_cold_report(_table(wh, "player_outliers"), _table(wh, "players"))


def status_counts(wh: Warehouse) -> DataFrame:
    return outliers.status_counts(_table(wh, "player_outliers"))


def team_stats(wh: Warehouse) -> DataFrame:
    return teams.team_stats(_table(wh, "game_logs"), _table(wh, "teams"))


def report_lines(wh: Warehouse) -> DataFrame:
    """The lines of the leaderboards, the hot/cold report and the team comparison, each with its place and its measure."""
    boards = reports.leaderboards(leaderboard_base(wh)).select(
        F.col("board").alias("report"), "rank", "player_id", F.col("full_name").alias("name"), F.col("value").cast("double")
    )
    # These two have a row for each player or team at most, so one task can number them.
    by_score = Window.orderBy(F.col("pts_zscore").desc(), F.col("player_id").asc())
    hot_cold = hot_cold_report(wh).select(
        F.lit("hot_cold_report").alias("report"), F.row_number().over(by_score).alias("rank"), "player_id",
        F.col("full_name").alias("name"), F.col("pts_zscore").alias("value"),
    )
    by_points = Window.orderBy(F.col("total_points").desc_nulls_first(), F.col("team").asc())
    comparison = team_stats(wh).select(
        F.lit("team_stats").alias("report"), F.row_number().over(by_points).alias("rank"), F.lit(None).cast("long").alias("player_id"),
        F.col("team").alias("name"), F.col("total_points").cast("double").alias("value"),
    )
    return boards.unionByName(hot_cold).unionByName(comparison)
