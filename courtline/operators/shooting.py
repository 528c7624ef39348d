"""Shooting efficiency and game results, from the stored logs' own columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHOOTING = ("points", "field_goals_made", "field_goals_att", "three_pointers_made", "free_throws_att")
# A free-throw attempt ends this share of a possession on average, as the usual formula has it.
FREE_THROW_WEIGHT = 0.44


def shooting_efficiency(game_logs: DataFrame) -> DataFrame:
    """Per player: true shooting and effective field-goal shares over the games with complete shooting columns.

    Both are ratios of sums, so every attempt weighs the same.  NULL without attempts.
    """
    complete = F.lit(True)
    for column in SHOOTING:
        complete = complete & F.col(column).isNotNull()
    sums = game_logs.groupBy("player_id").agg(
        F.count_if(complete).cast("int").alias("games"), *[F.sum(F.when(complete, F.col(c))).alias(c) for c in SHOOTING]
    )
    attempts = 2 * (F.col("field_goals_att") + FREE_THROW_WEIGHT * F.col("free_throws_att"))
    made = F.col("field_goals_made") + 0.5 * F.col("three_pointers_made")
    return sums.select(
        "player_id",
        "games",
        F.when(attempts != 0, F.col("points") / attempts).alias("ts_pct"),
        F.when(F.col("field_goals_att") != 0, made / F.col("field_goals_att")).alias("efg_pct"),
    )


SHOOTING_EFFICIENCY_SQL = """
WITH s AS (
  SELECT player_id, count(*) FILTER (ok) AS games, sum(points) FILTER (ok) AS p, sum(field_goals_made) FILTER (ok) AS m,
    sum(field_goals_att) FILTER (ok) AS a, sum(three_pointers_made) FILTER (ok) AS t, sum(free_throws_att) FILTER (ok) AS f
  FROM (SELECT *, points + field_goals_made + field_goals_att + three_pointers_made + free_throws_att IS NOT NULL AS ok FROM stored_game_logs)
  GROUP BY player_id
)
SELECT player_id, CAST(games AS INTEGER) AS games,
  CAST(p AS DOUBLE) / nullif(2 * (a + 0.44::DOUBLE * f), 0) AS ts_pct,
  (m + 0.5::DOUBLE * t) / nullif(a, 0) AS efg_pct
FROM s
"""


def game_results(game_logs: DataFrame) -> DataFrame:
    """One row per game: date, home and away team, both scores and the winner.

    The matchup names both teams and who is at home; rows with any other text
    there are left out.  The winner is the team that more rows name in
    ``win_loss``, not the one with more points, since the logs may lack players.
    """
    parts = F.split("matchup", " ")
    own, other = parts[0], parts[2]
    at_home = parts[1] == "vs."
    named = (F.size(parts) == 3) & parts[1].isin("vs.", "@") & (own != "") & (other != "")
    rows = game_logs.where(F.coalesce(F.when(F.size(parts) == 3, named), F.lit(False))).select(
        "game_id",
        F.when(at_home, own).otherwise(other).alias("home"),
        F.when(at_home, other).otherwise(own).alias("away"),
        "game_date",
        F.when(at_home, F.col("points")).alias("home_points"),
        F.when(~at_home, F.col("points")).alias("away_points"),
        F.when(F.col("win_loss") == "W", 1).when(F.col("win_loss") == "L", -1).otherwise(0).alias("own_win"),
        at_home.alias("at_home"),
    )
    home_margin = F.sum(F.when(F.col("at_home"), F.col("own_win")).otherwise(-F.col("own_win")))
    return rows.groupBy("game_id", "home", "away").agg(
        F.min("game_date").alias("game_date"),
        F.sum("home_points").cast("long").alias("home_points"),
        F.sum("away_points").cast("long").alias("away_points"),
        F.when(home_margin > 0, F.col("home")).when(home_margin < 0, F.col("away")).alias("winner"),
    )


GAME_RESULTS_SQL = r"""
WITH r AS (
  SELECT *, split_part(matchup, ' ', 1) AS own, split_part(matchup, ' ', 3) AS other, split_part(matchup, ' ', 2) = 'vs.' AS h,
    CASE win_loss WHEN 'W' THEN 1 WHEN 'L' THEN -1 ELSE 0 END AS w
  FROM stored_game_logs WHERE regexp_full_match(matchup, '[^ ]+ (vs\.|@) [^ ]+')
)
SELECT game_id, home, away, min(game_date) AS game_date,
  CAST(sum(points) FILTER (h) AS BIGINT) AS home_points, CAST(sum(points) FILTER (NOT h) AS BIGINT) AS away_points,
  CASE sign(sum(CASE WHEN h THEN w ELSE -w END)) WHEN 1 THEN home WHEN -1 THEN away END AS winner
FROM (SELECT *, CASE WHEN h THEN own ELSE other END AS home, CASE WHEN h THEN other ELSE own END AS away FROM r)
GROUP BY game_id, home, away
"""
