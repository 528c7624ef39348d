"""Team comparison: game logs attached to team names and aggregated per team.

The team dimension is broadcast after a bounded size check, so attaching names
never shuffles the fact table; the per-team aggregation is partial on the map
side, so a team holding a large share of all rows still sends one partial row
per task (and one per player for the distinct count) through the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions import round_half_even, round_ratio_half_up, season_of
from courtline.operators import metrics, outliers
from courtline.operators.joins import broadcast_if_small

# Relative standard deviation asked of the approximate distinct count; the
# HyperLogLog++ estimate then stays well inside a 5% error.
APPROX_RSD = 0.01


def team_names(teams: DataFrame) -> DataFrame:
    """(team_id, team) from the team dimension or the raw team list."""
    team_id = F.col("team_id") if "team_id" in teams.columns else F.col("id").alias("team_id")
    return teams.select(team_id, F.col("full_name").alias("team"))


def games_with_teams(game_logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Rows whose team id is a listed team, with that team's name; others drop out."""
    names = broadcast_if_small(team_names(teams))
    return game_logs.join(names, "team_id", "inner").select(
        "game_id", "player_id", "team_id", "team", "game_date", "points"
    )


def _team_aggregates(players: Column) -> list[Column]:
    return [
        players.alias("players"),
        F.sum("points").cast("long").alias("total_points"),
        F.count("points").alias("_n"),
    ]


def _team_stats(joined: DataFrame, keys: list[str], players: Column) -> DataFrame:
    agg = joined.groupBy(*keys).agg(*_team_aggregates(players))
    return agg.select(
        "team",
        F.col("players").cast("long").alias("players"),
        round_ratio_half_up("total_points", "_n", 1).alias("avg_pts_per_player_game"),
        "total_points",
        *[k for k in keys if k != "team"],
    )


def team_stats(game_logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team name: distinct players, points per player-game, total points.

    Ids sharing a name merge; a traded player counts for each team.  The mean
    is the exact ratio rounded half away from zero to one place.  Highest total
    first, a NULL total first of all, ties by name.
    """
    joined = games_with_teams(game_logs, teams)
    return _team_stats(joined, ["team"], F.count_distinct("player_id")).orderBy(
        F.col("total_points").desc_nulls_first(), F.col("team").asc()
    )


def team_stats_approx(game_logs: DataFrame, teams: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``team_stats`` with an approximate distinct player count (at least 1).

    HyperLogLog++ sketches merge on the map side, so no per-player rows cross
    the exchange: the cheaper choice when logs hold very many players per team.
    """
    joined = games_with_teams(game_logs, teams)
    players = F.greatest(F.approx_count_distinct("player_id", rsd), F.lit(1))
    return _team_stats(joined, ["team"], players).orderBy(
        F.col("total_points").desc_nulls_first(), F.col("team").asc()
    )


def team_stats_by_season(game_logs: DataFrame, teams: DataFrame) -> DataFrame:
    """``team_stats`` per (team, season), ordered by season, then as team_stats."""
    joined = games_with_teams(game_logs, teams).withColumn("season", season_of("game_date"))
    return _team_stats(joined, ["team", "season"], F.count_distinct("player_id")).orderBy(
        F.col("season").asc(), F.col("total_points").desc_nulls_first(), F.col("team").asc()
    )


def player_team_splits(game_logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Per player and team name: scored games, mean points, first and last game."""
    joined = games_with_teams(game_logs, teams)
    return joined.groupBy("player_id", "team").agg(
        F.count("points").cast("int").alias("games_played"),
        round_half_even(F.avg("points"), 3).alias("pts_avg"),
        F.min("game_date").alias("first_game"),
        F.max("game_date").alias("last_game"),
    )


GAMES_WITH_TEAMS_SQL = """
SELECT g.game_id, g.player_id, g.team_id, t.full_name AS team, g.game_date, g.points
FROM stored_game_logs g JOIN raw_teams t ON g.team_id = t.id
"""

TEAM_STATS_SQL = f"""
SELECT team, count(DISTINCT player_id) AS players,
       CASE WHEN count(points) > 0 THEN
         sign(sum(points)) * ((abs(sum(points)) * 20 + count(points)) // (2 * count(points))) / 10.0 + 0.0
       END AS avg_pts_per_player_game,
       CAST(sum(points) AS BIGINT) AS total_points
FROM ({GAMES_WITH_TEAMS_SQL}) g
GROUP BY team
ORDER BY total_points DESC NULLS FIRST, team
"""

TEAM_STATS_BY_SEASON_SQL = f"""
SELECT team, count(DISTINCT player_id) AS players,
       CASE WHEN count(points) > 0 THEN
         sign(sum(points)) * ((abs(sum(points)) * 20 + count(points)) // (2 * count(points))) / 10.0 + 0.0
       END AS avg_pts_per_player_game,
       CAST(sum(points) AS BIGINT) AS total_points,
       season
FROM (SELECT *, {metrics.SEASON_EXPR_SQL} AS season FROM ({GAMES_WITH_TEAMS_SQL})) g
GROUP BY team, season
ORDER BY season, total_points DESC NULLS FIRST, team
"""

PLAYER_TEAM_SPLITS_SQL = f"""
SELECT player_id, team, CAST(count(points) AS INTEGER) AS games_played,
       round_even(avg(points) * 1000, 0) / 1000 + 0.0 AS pts_avg,
       min(game_date) AS first_game, max(game_date) AS last_game
FROM ({GAMES_WITH_TEAMS_SQL}) g
GROUP BY player_id, team
"""


def current_teams(game_logs: DataFrame) -> DataFrame:
    """Each player's team at their latest game with a known team (ties to the larger game id)."""
    return (
        game_logs.where(F.col("team_id").isNotNull())
        .groupBy("player_id")
        .agg(F.max_by("team_id", F.struct("game_date", "game_id")).alias("team_id"))
    )


def team_form_report(game_logs: DataFrame, labels: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team name: players with a form label now, and how many are hot and cold.

    A player counts for the team of their latest game; players whose latest
    team is not listed drop out.  Highest hot count first, then fewest cold,
    then name.
    """
    names = broadcast_if_small(team_names(teams))
    per_player = labels.select("player_id", "status").join(current_teams(game_logs), "player_id", "inner")
    return (
        per_player.join(names, "team_id", "inner")
        .groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("scored"),
            F.count_if(F.col("status") == "hot").alias("hot"),
            F.count_if(F.col("status") == "cold").alias("cold"),
        )
        .orderBy(F.col("hot").desc(), F.col("cold").asc(), F.col("team").asc())
    )


TEAM_FORM_REPORT_SQL = f"""
WITH cur AS (
  SELECT player_id, arg_max(team_id, (game_date, game_id)) AS team_id
  FROM stored_game_logs WHERE team_id IS NOT NULL GROUP BY player_id
)
SELECT t.full_name AS team, count(*) AS scored,
       count(*) FILTER (WHERE o.status = 'hot') AS hot,
       count(*) FILTER (WHERE o.status = 'cold') AS cold
FROM ({outliers.PLAYER_OUTLIERS_SQL}) o JOIN cur USING (player_id) JOIN raw_teams t ON cur.team_id = t.id
GROUP BY t.full_name
ORDER BY hot DESC, cold ASC, team
"""


def opponent_splits(game_logs: DataFrame) -> DataFrame:
    """Per player, opponent and venue: games, scored games, mean points and wins.

    The matchup reads 'AAA vs. BBB' for a home game and 'AAA @ BBB' for an
    away game against BBB; any other middle token leaves the venue NULL.  One
    aggregation with map-side partial aggregation.
    """
    middle = F.split_part(F.col("matchup"), F.lit(" "), F.lit(2))
    venue = F.when(middle == "vs.", "home").when(middle == "@", "away")
    opponent = F.nullif(F.split_part(F.col("matchup"), F.lit(" "), F.lit(3)), F.lit(""))
    return (
        game_logs.select("player_id", "points", "win_loss", opponent.alias("opponent"), venue.alias("venue"))
        .groupBy("player_id", "opponent", "venue")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count("points").cast("int").alias("games_played"),
            round_half_even(F.avg("points"), 3).alias("pts_avg"),
            F.count_if(F.col("win_loss") == "W").alias("wins"),
        )
    )


OPPONENT_SPLITS_SQL = """
SELECT player_id,
       nullif(split_part(matchup, ' ', 3), '') AS opponent,
       CASE split_part(matchup, ' ', 2) WHEN 'vs.' THEN 'home' WHEN '@' THEN 'away' END AS venue,
       count(*) AS games,
       CAST(count(points) AS INTEGER) AS games_played,
       round_even(avg(points) * 1000, 0) / 1000 + 0.0 AS pts_avg,
       count(*) FILTER (WHERE win_loss = 'W') AS wins
FROM stored_game_logs
GROUP BY ALL
"""
