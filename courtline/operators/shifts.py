"""When a player's scoring changed for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_SIDE = 10
_DIGITS = 10**18


def scoring_shifts(game_logs: DataFrame, min_side: int = MIN_SIDE) -> DataFrame:
    """Per player, the date that best splits all scored games into an earlier and a later level of points.

    The best split leaves the smallest sum of squared differences from the two
    sides' means; the earliest of equally good ones wins.  With n games worth S
    points in all, and k of them worth s before the split, that is the one with
    the largest (n*s - k*S)^2 / (k*(n-k)).  These fractions are compared as
    whole part and 18 further digits, which tells any two of them apart for up
    to 60,000 games of a player.  All windows share one exchange on the player.
    """
    games = game_logs.where("points IS NOT NULL AND game_date IS NOT NULL").select("player_id", "game_date", "game_id", "points")
    in_order = Window.partitionBy("player_id").orderBy("game_date", "game_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    career = Window.partitionBy("player_id")
    points = F.col("points").cast("long")
    splits = games.select(
        "player_id",
        F.lead("game_date").over(in_order).alias("shift_date"),
        F.row_number().over(in_order).cast("long").alias("k"),
        F.sum(points).over(so_far).alias("s"),
        F.count("*").over(career).alias("n"),
        F.sum(points).over(career).alias("total"),
        F.sum(points * points).over(career).alias("squares"),
    ).where((F.col("k") >= min_side) & (F.col("n") - F.col("k") >= min_side))
    gap = (F.col("n") * F.col("s") - F.col("k") * F.col("total")).cast("decimal(18,0)")
    fraction = splits.withColumn("top", (gap * gap).cast("decimal(38,0)")).withColumn("bottom", (F.col("k") * (F.col("n") - F.col("k"))).cast("decimal(18,0)"))
    rest = ((F.col("top") % F.col("bottom")).cast("decimal(18,0)") * F.lit(_DIGITS).cast("decimal(19,0)")).cast("decimal(38,0)")
    ranked = fraction.withColumn("rest", rest)
    order = F.struct(F.expr("top div bottom"), F.expr("rest div bottom"), -F.col("k"))
    best = ranked.groupBy("player_id").agg(
        F.max_by(F.struct("shift_date", "k", "s", "n", "total", "squares", "top", "bottom"), order).alias("best")
    ).select("player_id", "best.*")
    spread = F.col("n") * F.col("squares") - F.col("total") * F.col("total")
    return best.select(
        "player_id",
        "shift_date",
        F.col("k").cast("int").alias("games_before"),
        (F.col("n") - F.col("k")).cast("int").alias("games_after"),
        (F.col("s") / F.col("k")).alias("pts_before"),
        ((F.col("total") - F.col("s")) / (F.col("n") - F.col("k"))).alias("pts_after"),
        F.when(spread != 0, F.col("top").cast("double") / F.col("bottom").cast("double") / spread).alias("explained"),
    )


SCORING_SHIFTS_SQL = """
WITH g AS (
  SELECT player_id, lead(game_date) OVER w AS shift_date, row_number() OVER w AS k, CAST(sum(points) OVER w AS HUGEINT) AS s,
    count(*) OVER p AS n, CAST(sum(points) OVER p AS HUGEINT) AS total, CAST(sum(points * points) OVER p AS HUGEINT) AS squares
  FROM stored_game_logs WHERE points IS NOT NULL AND game_date IS NOT NULL
  WINDOW p AS (PARTITION BY player_id),
    w AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
f AS (SELECT *, (n * s - k * total) * (n * s - k * total) AS top, CAST(k * (n - k) AS HUGEINT) AS bottom FROM g WHERE k >= 10 AND n - k >= 10)
SELECT player_id, shift_date, CAST(k AS INTEGER) AS games_before, CAST(n - k AS INTEGER) AS games_after,
  s::DOUBLE / k AS pts_before, (total - s)::DOUBLE / (n - k) AS pts_after,
  top::DOUBLE / bottom / nullif(n * squares - total * total, 0) AS explained
FROM f
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY top // bottom DESC, (top % bottom) * 1000000000000000000 // bottom DESC, k) = 1
"""
