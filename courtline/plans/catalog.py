"""Ready-made queries over a data folder.

Each function takes a session and a folder holding the landed feeds
(``raw_teams``, ``raw_players``, ``raw_game_logs``) and the previous
``stored_game_logs`` as Parquet, and returns a lazy DataFrame.  Nothing is
collected; the caller decides whether to write, show or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import (
    checks,
    conform,
    deliveries,
    dimensions,
    forecast,
    losses,
    merge,
    metrics,
    outliers,
    ratings,
    reports,
    shifts,
    shooting,
    similarity,
    standings,
    teams,
    workload,
)
from courtline.sources import FeedPaths


def _feeds(data_dir: str) -> FeedPaths:
    return FeedPaths(data_dir)


def _conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform_game_logs(_feeds(data_dir).game_logs(spark))


# --- dimensions and conforming -------------------------------------------------


def teams_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.teams_dimension(_feeds(data_dir).teams(spark))


def players_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.players_dimension(_feeds(data_dir).players(spark))


def active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.active_players(_feeds(data_dir).players(spark))


def conform_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir)


def season_game_logs(spark: SparkSession, data_dir: str, season: str = "2024-25") -> DataFrame:
    return conform.season_game_logs(_conformed(spark, data_dir), season)


def roster_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.roster_semi_join(_conformed(spark, data_dir), _feeds(data_dir).players(spark))


def dropped_inactive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.dropped_inactive_rows(_conformed(spark, data_dir), _feeds(data_dir).players(spark))


def validate_raw_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.validate_raw_game_logs(_feeds(data_dir).game_logs(spark))


# --- merge and backfill ----------------------------------------------------------


def upsert_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered rows (no roster filter) merged into the stored game_logs."""
    feeds = _feeds(data_dir)
    return merge.upsert_game_logs(feeds.stored(spark), _conformed(spark, data_dir))


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = _feeds(data_dir)
    return merge.upsert_changes(feeds.stored(spark), _conformed(spark, data_dir))


def corrected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.corrected_deliveries(_conformed(spark, data_dir))


def backfill_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.backfill_team_ids(_conformed(spark, data_dir), _feeds(data_dir).teams(spark))


def unresolved_team_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.unresolved_team_rows(backfill_team_ids(spark, data_dir))


# --- metrics over the stored game logs ---------------------------------------------


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feeds(data_dir).stored(spark)


def chronological_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.chronological_logs(_stored(spark, data_dir))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rolling_stats(_stored(spark, data_dir))


def rolling_stats_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rolling_stats_by_season(_stored(spark, data_dir))


def rolling_stats_by_team_stint(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rolling_stats_by_team_stint(_stored(spark, data_dir))


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.season_summary(_stored(spark, data_dir))


def season_summary_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.season_summary_by_season(_stored(spark, data_dir))


def monthly_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_consistency(_stored(spark, data_dir))


def rest_day_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.rest_day_splits(_stored(spark, data_dir))


def minutes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.minutes_load(_stored(spark, data_dir))


def latest_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.latest_form_from_logs(_stored(spark, data_dir))


def baseline_with_form(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = _stored(spark, data_dir)
    return metrics.baseline_with_form(metrics.season_summary(logs), metrics.latest_form_from_logs(logs))


def player_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.player_outliers(_stored(spark, data_dir))


def player_outliers_by_season(spark: SparkSession, data_dir: str, season: str = "2024-25") -> DataFrame:
    return outliers.player_outliers(reports.season_rows(_stored(spark, data_dir), season))


def player_form_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.player_form_history(_stored(spark, data_dir))


def form_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.form_streaks(outliers.player_form_history(_stored(spark, data_dir)))


def team_form_report(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = _stored(spark, data_dir)
    return teams.team_form_report(logs, outliers.player_outliers(logs), _feeds(data_dir).teams(spark))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.status_counts(player_outliers(spark, data_dir))


# --- dashboard reports ----------------------------------------------------------------


def leaderboard_base(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = metrics.season_summary(_stored(spark, data_dir))
    return reports.leaderboard_base(summary, _feeds(data_dir).players(spark))


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_scorers(leaderboard_base(spark, data_dir))


def top_rebounders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_rebounders(leaderboard_base(spark, data_dir))


def top_playmakers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_playmakers(leaderboard_base(spark, data_dir))


def most_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_consistent(leaderboard_base(spark, data_dir))


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leaderboards(leaderboard_base(spark, data_dir))


def leaderboards_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = metrics.season_summary_by_season(_stored(spark, data_dir))
    base = reports.leaderboard_base(summary, _feeds(data_dir).players(spark))
    return reports.leaderboards(base, partition=["season"])


def player_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.player_list(_stored(spark, data_dir), _feeds(data_dir).players(spark))


def player_trend(spark: SparkSession, data_dir: str, player_id: int | None = None) -> DataFrame:
    return reports.player_trend(_stored(spark, data_dir), player_id)


def resolve_player(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    return reports.resolve_player(player_list(spark, data_dir), name)


def hot_cold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hot_cold_report(player_outliers(spark, data_dir), _feeds(data_dir).players(spark))


# --- team comparison ---------------------------------------------------------------------


def games_with_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.games_with_teams(_stored(spark, data_dir), _feeds(data_dir).teams(spark))


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.team_stats(_stored(spark, data_dir), _feeds(data_dir).teams(spark))


def opponent_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.opponent_splits(_stored(spark, data_dir))


def team_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.team_stats_approx(_stored(spark, data_dir), _feeds(data_dir).teams(spark))


def team_stats_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.team_stats_by_season(_stored(spark, data_dir), _feeds(data_dir).teams(spark))


def player_team_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.player_team_splits(_stored(spark, data_dir), _feeds(data_dir).teams(spark))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.season_standings(_stored(spark, data_dir), _feeds(data_dir).teams(spark))


def absence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.absence_impact(_stored(spark, data_dir), _feeds(data_dir).teams(spark))


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return shooting.game_results(_stored(spark, data_dir))


# --- scoring analysis -------------------------------------------------------------------


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_players(leaderboard_base(spark, data_dir))


def next_game_forecast(spark: SparkSession, data_dir: str, cutoff: str = forecast.DEFAULT_CUTOFF) -> DataFrame:
    return forecast.next_game_forecast(_stored(spark, data_dir), cutoff)


def label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.label_backtest(_stored(spark, data_dir))


def shooting_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return shooting.shooting_efficiency(_stored(spark, data_dir))


def refresh_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = _feeds(data_dir)
    return losses.refresh_losses(feeds.stored(spark), feeds.game_logs(spark), feeds.players(spark))


def scoring_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.scoring_shifts(_stored(spark, data_dir))


def team_four_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.team_four_factors(_feeds(data_dir).game_logs(spark))


def defence_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.defence_ratings(_stored(spark, data_dir))


# --- integrity checks ----------------------------------------------------------------------


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = _feeds(data_dir)
    return checks.check_primary_key(feeds.teams(spark), feeds.players(spark), feeds.stored(spark))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = _feeds(data_dir)
    return checks.check_foreign_key(_conformed(spark, data_dir), feeds.players(spark), feeds.teams(spark))


def check_column_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = _feeds(data_dir)
    return checks.check_column_domain(feeds.teams(spark), feeds.players(spark), feeds.game_logs(spark))
