"""How rest and recent minutes bear on a player: scoring by rest, and minutes over the last days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtline.functions import round_half_even


def _by_day() -> WindowSpec:
    """A player's games ordered by day number, so that frames can span calendar days."""
    return Window.partitionBy("player_id").orderBy(F.unix_date("game_date"))


def rest_day_splits(game_logs: DataFrame) -> DataFrame:
    """Per player, scored games and mean points on the day after a game, and after one or more rest days.

    Games on one date share the previous date.  A player's first date and rows
    without a date count on neither side.  The grouping reuses the window's
    partitioning, so the games are shuffled once.
    """
    previous = F.max("game_date").over(_by_day().rangeBetween(Window.unboundedPreceding, -1))
    gap = F.when(F.col("game_date").isNotNull(), F.datediff("game_date", previous))
    played = game_logs.select("player_id", "game_date", "points").select("player_id", "points", gap.alias("gap"))
    next_day, rested = (F.when(side, F.col("points")) for side in (F.col("gap") == 1, F.col("gap") > 1))
    return played.groupBy("player_id").agg(
        F.count(next_day).cast("int").alias("b2b_games"),
        round_half_even(F.avg(next_day), 3).alias("b2b_pts_avg"),
        F.count(rested).cast("int").alias("rested_games"),
        round_half_even(F.avg(rested), 3).alias("rested_pts_avg"),
    )


REST_DAY_SPLITS_SQL = """
WITH d AS (
  SELECT player_id, game_date, game_date - lag(game_date) OVER (PARTITION BY player_id ORDER BY game_date) AS gap
  FROM (SELECT DISTINCT player_id, game_date FROM stored_game_logs WHERE game_date IS NOT NULL)
)
SELECT g.player_id,
  CAST(count(points) FILTER (gap = 1) AS INTEGER) AS b2b_games,
  round_even(avg(points) FILTER (gap = 1) * 1000, 0) / 1000 + 0.0 AS b2b_pts_avg,
  CAST(count(points) FILTER (gap > 1) AS INTEGER) AS rested_games,
  round_even(avg(points) FILTER (gap > 1) * 1000, 0) / 1000 + 0.0 AS rested_pts_avg
FROM stored_game_logs g LEFT JOIN d ON g.player_id = d.player_id AND g.game_date = d.game_date
GROUP BY g.player_id
"""


def minutes_load(game_logs: DataFrame) -> DataFrame:
    """Per game, the player's minutes over the 7 and 14 calendar days that end on its date.

    All games of a date count for each other.  Null and NaN minutes add
    nothing; without any minutes in the span the sum is NULL, and so it is for
    rows without a date.
    """
    minutes = F.when(~F.isnan("minutes"), F.col("minutes"))

    def over_days(days: int) -> Column:
        return F.when(F.col("game_date").isNotNull(), F.sum(minutes).over(_by_day().rangeBetween(1 - days, 0)))

    return game_logs.select(
        "game_id", "player_id", "game_date", over_days(7).alias("minutes_7d"), over_days(14).alias("minutes_14d")
    )


MINUTES_LOAD_SQL = """
WITH m AS (SELECT game_id, player_id, game_date, CASE WHEN NOT isnan(minutes) THEN minutes END AS minutes FROM stored_game_logs)
SELECT game_id, player_id, game_date,
  CASE WHEN game_date IS NOT NULL THEN sum(minutes) OVER (
    PARTITION BY player_id ORDER BY game_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) END AS minutes_7d,
  CASE WHEN game_date IS NOT NULL THEN sum(minutes) OVER (
    PARTITION BY player_id ORDER BY game_date RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW) END AS minutes_14d
FROM m
"""
