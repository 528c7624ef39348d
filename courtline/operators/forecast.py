"""Forecasts of a player's points in the next game, and a check of what hot and cold labels were worth."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators import outliers

MIN_EARLIER_GAMES = 10
RECENT_DAYS = 21
DEFAULT_CUTOFF = "2025-01-01"
# Weight of the plain mean against the learned correction, in squared points; it keeps few games from bending the model.
PULL = 100.0

# What the model knows of a game besides the player's mean, all of it known before the game.
SIGNALS = ("one", "recent", "longer", "minutes", "home", "next_day")


def _with_signals(game_logs: DataFrame) -> DataFrame:
    """Scored games with the player's mean over earlier dates and the model's signals.

    Frames end on the day before the game, so two games on one date don't see each other.
    """
    day = F.unix_date("game_date")
    by_day = Window.partitionBy("player_id").orderBy(day)
    earlier = by_day.rangeBetween(Window.unboundedPreceding, -1)
    recent, longer = by_day.rangeBetween(-RECENT_DAYS, -1), by_day.rangeBetween(-3 * RECENT_DAYS, -1)
    minutes = F.when(~F.isnan("minutes"), F.col("minutes"))
    baseline = F.avg("points").over(earlier)
    played = game_logs.where(F.col("game_date").isNotNull()).select(
        "game_id",
        "player_id",
        "game_date",
        "points",
        baseline.alias("baseline"),
        F.count("points").over(earlier).alias("earlier"),
        F.lit(1.0).alias("one"),
        (F.avg("points").over(recent) - baseline).alias("recent"),
        (F.avg("points").over(longer) - baseline).alias("longer"),
        (F.avg(minutes).over(recent) - F.avg(minutes).over(earlier)).alias("minutes"),
        F.when(F.col("matchup").contains(" vs. "), 1.0).when(F.col("matchup").contains(" @ "), -1.0).alias("home"),
        F.when(day - F.max(day).over(earlier) == 1, 1.0).alias("next_day"),
    )
    return played.where(F.col("points").isNotNull() & (F.col("earlier") >= MIN_EARLIER_GAMES)).fillna(0.0, list(SIGNALS))


def _learned(games: DataFrame) -> list[float]:
    """Least-squares weights of the signals for what the mean misses; their sums are one aggregation over the games."""
    miss = F.col("points") - F.col("baseline")
    pairs = [(i, j) for i in range(len(SIGNALS)) for j in range(i + 1)]
    products = [F.sum(F.col(SIGNALS[i]) * F.col(SIGNALS[j])) for i, j in pairs]
    sums = games.agg(*products, *[F.sum(F.col(s) * miss) for s in SIGNALS]).first()
    squares = np.eye(len(SIGNALS)) * PULL
    for (i, j), value in zip(pairs, sums):
        squares[i, j] += value or 0.0
        if i != j:
            squares[j, i] += value or 0.0
    return np.linalg.solve(squares, [value or 0.0 for value in sums[len(pairs) :]]).tolist()


def next_game_forecast(game_logs: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Points that each player was to be expected to score in every game from ``cutoff`` on.

    ``baseline`` is the player's mean over all earlier dates.  ``forecast``
    corrects it by recent form, recent minutes, home or away and rest, with
    weights learned from the games before ``cutoff`` alone.  Without such games
    it equals the baseline.  Players need 10 scored games on earlier dates.
    """
    games = _with_signals(game_logs)
    first = F.lit(cutoff).cast("date")
    weights = _learned(games.where(F.col("game_date") < first))
    forecast = sum((F.col(s) * w for s, w in zip(SIGNALS, weights)), F.col("baseline"))
    return games.where(F.col("game_date") >= first).select("game_id", "player_id", "points", "baseline", forecast.alias("forecast"))


def label_backtest(game_logs: DataFrame, games_after: int = 5) -> DataFrame:
    """How players went on to score after each label: one row for 'hot', 'cold' and 'normal'.

    Every game's label is the one known on that evening.  A label's follow-up is
    the mean of the points in the player's next five games minus the average that
    the label was judged by; labels without a scored game after them are left out.
    The frames that look forward use the same order and partitions as those that
    look back, so the logs are shuffled once.
    """
    ahead = Window.partitionBy("player_id").orderBy("game_date").rowsBetween(1, games_after)
    history = outliers.player_form_history(game_logs)
    follow_up: Column = F.avg("points").over(ahead) - F.col("pts_avg")
    judged = history.select("status", follow_up.alias("change")).where("status <> 'unscored' AND change IS NOT NULL")
    return judged.groupBy("status").agg(
        F.count(F.lit(1)).alias("labels"),
        F.avg("change").alias("pts_change"),
        F.avg((F.col("change") > 0).cast("double")).alias("above_share"),
    )


LABEL_BACKTEST_SQL = f"""
WITH f AS (
  SELECT status, avg(points) OVER (PARTITION BY player_id ORDER BY game_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) - pts_avg AS change
  FROM ({outliers.PLAYER_FORM_HISTORY_SQL})
)
SELECT status, count(*) AS labels, avg(change) AS pts_change, avg(CAST(change > 0 AS INTEGER)) AS above_share
FROM f WHERE status <> 'unscored' AND change IS NOT NULL GROUP BY status
"""
