"""What the landed feed says against itself and against the stored logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions import null_safe_differs
from courtline.operators.joins import broadcast_if_small

COUNTS = ("FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS")
_SIDE = ("Game_ID", "_team")


def _with_side(feed: DataFrame) -> DataFrame:
    return feed.withColumn("_team", F.split("MATCHUP", " ")[0])


def two_result_sides(feed: DataFrame) -> DataFrame:
    """Game and team pairs whose deliveries say both that the team won and that it lost."""
    sides = _with_side(feed).groupBy(*_SIDE).agg(F.bool_or(F.col("WL") == "W").alias("won"), F.bool_or(F.col("WL") == "L").alias("lost"))
    return sides.where("won AND lost").select(*_SIDE)


def with_broken_rules(feed: DataFrame, two_results: DataFrame) -> DataFrame:
    """The feed with ``broken_rules``, the box-score rules that each delivery breaks; a comparison with NULL breaks none.

    ``two_results`` comes from ``two_result_sides``.
    """
    negative = F.lit(False)
    for column in COUNTS:
        negative = negative | F.coalesce(F.col(column) < 0, F.lit(False))
    over = [F.coalesce(F.col(made) > F.col(tried), F.lit(False)) for made, tried in (("FGM", "FGA"), ("FG3M", "FG3A"), ("FTM", "FTA"))]
    rules = {
        "made_over_attempted": over[0] | over[1] | over[2],
        "points_sum": F.col("PTS") != 2 * F.col("FGM") + F.col("FG3M") + F.col("FTM"),
        "rebounds_sum": F.col("REB") != F.col("OREB") + F.col("DREB"),
        "negative_count": negative,
        "two_results": F.col("_two"),
    }
    marked = broadcast_if_small(two_results.withColumn("_two", F.lit(True)))
    broken = F.array_compact(F.array(*[F.when(breaks, F.lit(rule)) for rule, breaks in rules.items()]))
    return _with_side(feed).join(marked, list(_SIDE), "left").select(*feed.columns, broken.alias("broken_rules"))


QUARANTINE_SQL = """
WITH d AS (
  SELECT *, bool_or(WL = 'W') OVER side AND bool_or(WL = 'L') OVER side AS two
  FROM raw_game_logs WINDOW side AS (PARTITION BY Game_ID, split_part(MATCHUP, ' ', 1))
),
r AS (
  SELECT *, 'made_over_attempted' AS rule FROM d WHERE FGM > FGA OR FG3M > FG3A OR FTM > FTA
  UNION ALL SELECT *, 'points_sum' FROM d WHERE PTS <> 2 * FGM + FG3M + FTM
  UNION ALL SELECT *, 'rebounds_sum' FROM d WHERE REB <> OREB + DREB
  UNION ALL SELECT *, 'negative_count' FROM d
    WHERE least(FGM, FGA, FG3M, FG3A, FTM, FTA, OREB, DREB, REB, AST, STL, BLK, TOV, PF, PTS) < 0
  UNION ALL SELECT *, 'two_results' FROM d WHERE two
)
SELECT DISTINCT Game_ID AS game_id, Player_ID AS player_id, seq, rule FROM r
"""


def stale_stats(game_logs: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored values that a key's latest delivery contradicts, one row for each; a NULL in the delivery contradicts nothing.

    ``delivered`` holds conformed deliveries with ``seq``.  Only the latest
    delivery of each key meets the stored rows.
    """
    columns = [c for c in schemas.GAME_LOG_COLUMNS if c not in schemas.GAME_LOG_KEY]
    latest = delivered.groupBy(*schemas.GAME_LOG_KEY).agg(F.max_by(F.struct(*columns), "seq").alias("latest"))

    def difference(column: str) -> Column:
        new = F.col(f"latest.{column}")
        values = F.struct(
            F.lit(column).alias("column_name"), F.col(column).cast("string").alias("stored_value"), new.cast("string").alias("latest_value")
        )
        return F.when(new.isNotNull() & null_safe_differs(F.col(column), new), values)

    differences = F.array_compact(F.array(*[difference(c) for c in columns]))
    joined = game_logs.join(latest, list(schemas.GAME_LOG_KEY))
    return joined.select(*schemas.GAME_LOG_KEY, F.inline(differences))


def stale_stats_sql(game_logs_sql: str, delivered_sql: str) -> str:
    columns = [c for c in schemas.GAME_LOG_COLUMNS if c not in schemas.GAME_LOG_KEY]
    parts = [
        f"SELECT game_id, player_id, '{c}' AS column_name, CAST(s.{c} AS VARCHAR) AS stored_value, CAST(d.{c} AS VARCHAR) AS latest_value "
        f"FROM s JOIN d USING (game_id, player_id) WHERE d.{c} IS NOT NULL AND s.{c} IS DISTINCT FROM d.{c}"
        for c in columns
    ]
    latest = f"SELECT * FROM ({delivered_sql}) QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY seq DESC) = 1"
    return f"WITH s AS ({game_logs_sql}), d AS ({latest}) " + " UNION ALL ".join(parts)
