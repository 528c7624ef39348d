"""What a daily refresh would lose: stored games that the landed feed can't bring back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.joins import broadcast_if_small


def refresh_losses(game_logs: DataFrame, feed: DataFrame, players: DataFrame) -> DataFrame:
    """Players with stored games that a refresh from ``feed`` would drop, and why.

    A refresh rebuilds the game logs from the delivered games of active listed
    players alone.  Stored and delivered keys meet in one aggregation, in which
    repeated deliveries shrink to one row before they are shuffled; a second one
    sums up each player, so only per-player rows meet the player list.
    """
    stored = game_logs.select("game_id", "player_id", "game_date", F.lit(1).alias("stored"), F.lit(False).alias("delivered"))
    landed = feed.select(
        F.col("Game_ID").alias("game_id"), F.col("Player_ID").alias("player_id"),
        F.lit(None).cast("date").alias("game_date"), F.lit(0).alias("stored"), F.lit(True).alias("delivered"),
    )
    keys = stored.unionByName(landed).groupBy("player_id", "game_id").agg(
        F.sum("stored").alias("stored"), F.max("delivered").alias("delivered"),
        F.min("game_date").alias("first"), F.max("game_date").alias("last"),
    )

    def figures(prefix: str, rows: Column) -> list[Column]:
        return [
            F.sum(F.when(rows, F.col("stored")).otherwise(0)).alias(f"{prefix}_games"),
            F.min(F.when(rows, F.col("first"))).alias(f"{prefix}_first"),
            F.max(F.when(rows, F.col("last"))).alias(f"{prefix}_last"),
        ]

    per_player = keys.groupBy("player_id").agg(
        F.max("delivered").alias("any_delivered"), *figures("all", F.lit(True)), *figures("missing", ~F.col("delivered"))
    )
    listed = players.select(F.col("id").alias("player_id"), "full_name", F.coalesce("is_active", F.lit(False)).alias("active"))
    joined = per_player.where("all_games > 0").join(broadcast_if_small(listed), "player_id", "left")

    def lost(figure: str) -> Column:
        return F.when(F.col("active"), F.col(f"missing_{figure}")).otherwise(F.col(f"all_{figure}"))

    reason = (
        F.when(F.col("active").isNull(), "unlisted")
        .when(~F.col("active"), "inactive")
        .when(~F.col("any_delivered"), "not_delivered")
        .otherwise("partly_delivered")
    )
    return joined.select(
        "player_id", "full_name", F.col("all_games").alias("stored_games"), lost("games").alias("lost_games"),
        lost("first").alias("first_lost"), lost("last").alias("last_lost"), reason.alias("reason"),
    ).where("lost_games > 0")


REFRESH_LOSSES_SQL = """
WITH l AS (
  SELECT s.player_id, s.game_date, p.id, p.full_name, p.is_active,
    NOT coalesce(p.is_active, false)
      OR NOT EXISTS (SELECT 1 FROM raw_game_logs r WHERE r.Game_ID = s.game_id AND r.Player_ID = s.player_id) AS lost
  FROM stored_game_logs s LEFT JOIN raw_players p ON p.id = s.player_id
)
SELECT player_id, any_value(full_name) AS full_name, count(*) AS stored_games, count(*) FILTER (lost) AS lost_games,
  min(game_date) FILTER (lost) AS first_lost, max(game_date) FILTER (lost) AS last_lost,
  CASE WHEN any_value(id) IS NULL THEN 'unlisted' WHEN NOT any_value(is_active) THEN 'inactive'
       WHEN player_id NOT IN (SELECT Player_ID FROM raw_game_logs) THEN 'not_delivered' ELSE 'partly_delivered' END AS reason
FROM l GROUP BY player_id HAVING count(*) FILTER (lost) > 0
"""
