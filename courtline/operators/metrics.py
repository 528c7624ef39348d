"""Per-player rolling means, season summaries and current form.

Rolling frames count rows, not days: a game with a NULL stat takes a slot in
the frame but not in the mean, early games use a shorter frame, and a frame of
only NULLs gives NULL, exactly what ``avg`` over ``rowsBetween`` computes.

All six rolling means share one window specification, so Spark plans a single
exchange on ``player_id``, one sort and one ``Window`` node.  A following
aggregation by player reuses that partitioning without another exchange.

Window partitions stay small however large the table grows: the rolling key
(player_id, game_date) is checked inside the same pass and must be unique, so
one player's partition holds at most one row per calendar day covered by the
data (a few thousand rows for a decade).  More data means more players and
more partitions, not longer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions import consistency, round_half_even, season_of

ROLLED = (("points", "pts"), ("rebounds", "reb"), ("assists", "ast"))
FRAMES = (5, 10)
SUMMARY_OUTPUT = frozenset(schemas.SUMMARY_COLUMNS)


class RollingKeyError(RuntimeError):
    """A NULL game date, or two games of one player on one date."""


def _player_order(partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy("game_date", "game_id")


def _checked_game_date(w: Window) -> Column:
    """``game_date``, failing the job on a NULL player or date or a player's repeated date.

    Rows are ordered by date within a player, so a repeated date is always
    next to its twin and ``lag`` over the same window finds it without another
    sort or exchange.
    """
    date = F.col("game_date")
    repeated = F.coalesce(F.lag(date).over(w) == date, F.lit(False))
    return F.when(
        F.col("player_id").isNull() | date.isNull() | repeated,
        F.raise_error(
            F.concat(
                F.lit("rolling key violated for player_id="),
                F.coalesce(F.col("player_id").cast("string"), F.lit("NULL")),
                F.lit(" game_date="),
                F.coalesce(date.cast("string"), F.lit("NULL")),
            )
        ),
    ).otherwise(date)


def with_rolling_means(game_logs: DataFrame, partition: list[str] | None = None, check_key: bool = True) -> DataFrame:
    """``game_logs`` with the six rolling means added (rounded to 2 places)."""
    partition = partition or ["player_id"]
    w = _player_order(partition)
    means = [
        round_half_even(F.avg(stat).over(w.rowsBetween(-(n - 1), 0)), 2).alias(f"{short}_roll{n}")
        for n in FRAMES
        for stat, short in ROLLED
    ]
    date = _checked_game_date(w).alias("game_date") if check_key else F.col("game_date")
    others = [c for c in game_logs.columns if c != "game_date"]
    return game_logs.select(*others, date, *means)


def rolling_stats(game_logs: DataFrame) -> DataFrame:
    """One row per game: points, rebounds, assists and their 5- and 10-game means."""
    return with_rolling_means(game_logs).select(*schemas.ROLLING_COLUMNS)


def rolling_stats_by_season(game_logs: DataFrame) -> DataFrame:
    """As ``rolling_stats``, but each player's frames restart at every season."""
    seasoned = game_logs.withColumn("season", season_of("game_date"))
    return with_rolling_means(seasoned, ["player_id", "season"]).select(*schemas.ROLLING_COLUMNS, "season")


def summary_aggregates() -> list[Column]:
    return [
        F.count("points").alias("_n"),
        F.avg("points").alias("_pts_avg"),
        F.avg("rebounds").alias("_reb_avg"),
        F.avg("assists").alias("_ast_avg"),
        F.stddev_samp("points").alias("_pts_std"),
        F.avg("minutes").alias("_min_avg"),
    ]


def summary_columns() -> list[Column]:
    return [
        F.col("_n").cast("int").alias("games_played"),
        round_half_even("_pts_avg", 3).alias("pts_avg"),
        round_half_even("_reb_avg", 3).alias("reb_avg"),
        round_half_even("_ast_avg", 3).alias("ast_avg"),
        round_half_even("_pts_std", 3).alias("pts_std"),
        round_half_even(consistency("_pts_std", "_pts_avg"), 3).alias("pts_consistency"),
        round_half_even("_min_avg", 3).alias("min_avg"),
    ]


def season_summary(game_logs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per player: scored games, means, sample deviation of points, consistency.

    ``games_played`` counts non-NULL points; the deviation is the sample one
    (NULL for fewer than two games); consistency is std/mean from the
    unrounded values and only for a positive mean.  All six are rounded to
    3 places.  A player with only NULL points still gets a row.
    """
    keys = ["player_id"] + list(by or [])
    return game_logs.groupBy(*keys).agg(*summary_aggregates()).select("player_id", *summary_columns(), *(by or []))


def season_summary_by_season(game_logs: DataFrame) -> DataFrame:
    seasoned = game_logs.withColumn("season", season_of("game_date"))
    return season_summary(seasoned, by=["season"]).select(*schemas.SUMMARY_COLUMNS, "season")


def latest_form(rolling: DataFrame) -> DataFrame:
    """Each player's latest game date and the 5-game points mean on that row.

    The value is kept even when NULL; a tie on the latest date goes to the
    larger game id, if ``rolling`` has game ids.  One aggregation; with dates
    alone to order by, no row is sorted.
    """
    order = F.struct("game_date", "game_id") if "game_id" in rolling.columns else F.col("game_date")
    return rolling.groupBy("player_id").agg(
        F.max("game_date").alias("last_game_date"),
        F.max_by("pts_roll5", order).alias("pts_roll5"),
    )


def latest_form_from_logs(game_logs: DataFrame) -> DataFrame:
    """``latest_form`` straight from game_logs (the window keeps ``game_id``)."""
    return latest_form(with_rolling_means(game_logs))


def baseline_with_form(summary: DataFrame, form: DataFrame) -> DataFrame:
    """Season baseline and current form side by side, one row per player."""
    return summary.select("player_id", "games_played", "pts_avg", "pts_std").join(
        form.select("player_id", "pts_roll5"), "player_id", "inner"
    )


def chronological_logs(game_logs: DataFrame) -> DataFrame:
    """game_logs in each player's chronological order (a global, range-partitioned sort)."""
    return game_logs.orderBy(
        F.col("player_id").asc(),
        F.col("game_date").asc_nulls_last(),
        F.col("game_id").asc(),
    )


ROLLING_STATS_SQL = """
WITH w AS (
  SELECT player_id, game_date, points, rebounds, assists,
    avg(points)   OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS p5,
    avg(rebounds) OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS r5,
    avg(assists)  OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS a5,
    avg(points)   OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS p10,
    avg(rebounds) OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS r10,
    avg(assists)  OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS a10
  FROM stored_game_logs
)
SELECT player_id, game_date, points, rebounds, assists,
  round_even(p5 * 100, 0) / 100 + 0.0 AS pts_roll5,
  round_even(r5 * 100, 0) / 100 + 0.0 AS reb_roll5,
  round_even(a5 * 100, 0) / 100 + 0.0 AS ast_roll5,
  round_even(p10 * 100, 0) / 100 + 0.0 AS pts_roll10,
  round_even(r10 * 100, 0) / 100 + 0.0 AS reb_roll10,
  round_even(a10 * 100, 0) / 100 + 0.0 AS ast_roll10
FROM w
"""

SEASON_SUMMARY_SQL = """
SELECT player_id,
  CAST(count(points) AS INTEGER) AS games_played,
  round_even(avg(points) * 1000, 0) / 1000 + 0.0 AS pts_avg,
  round_even(avg(rebounds) * 1000, 0) / 1000 + 0.0 AS reb_avg,
  round_even(avg(assists) * 1000, 0) / 1000 + 0.0 AS ast_avg,
  round_even(stddev_samp(points) * 1000, 0) / 1000 + 0.0 AS pts_std,
  round_even(CASE WHEN avg(points) > 0 THEN stddev_samp(points) / avg(points) END * 1000, 0) / 1000 + 0.0 AS pts_consistency,
  round_even(avg(minutes) * 1000, 0) / 1000 + 0.0 AS min_avg
FROM stored_game_logs
GROUP BY player_id
"""

LATEST_FORM_SQL = f"""
SELECT player_id, max(game_date) AS last_game_date,
       arg_max_null(pts_roll5, (game_date, game_id)) AS pts_roll5
FROM (
  SELECT r.*, g.game_id FROM ({ROLLING_STATS_SQL}) r
  JOIN stored_game_logs g USING (player_id, game_date)
)
GROUP BY player_id
"""

BASELINE_WITH_FORM_SQL = f"""
SELECT s.player_id, s.games_played, s.pts_avg, s.pts_std, f.pts_roll5
FROM ({SEASON_SUMMARY_SQL}) s JOIN ({LATEST_FORM_SQL}) f USING (player_id)
"""

CHRONOLOGICAL_LOGS_SQL = """
SELECT * FROM stored_game_logs ORDER BY player_id, game_date NULLS LAST, game_id
"""

SEASON_EXPR_SQL = (
    "CAST(CASE WHEN month(game_date) >= 7 THEN year(game_date) ELSE year(game_date) - 1 END AS VARCHAR) || '-' || "
    "lpad(CAST((CASE WHEN month(game_date) >= 7 THEN year(game_date) ELSE year(game_date) - 1 END + 1) % 100 AS VARCHAR), 2, '0')"
)

ROLLING_STATS_BY_SEASON_SQL = ROLLING_STATS_SQL.replace(
    "FROM stored_game_logs", f"FROM (SELECT *, {SEASON_EXPR_SQL} AS season FROM stored_game_logs)"
).replace("PARTITION BY player_id", "PARTITION BY player_id, season").replace(
    "SELECT player_id, game_date, points, rebounds, assists,\n    avg", "SELECT player_id, game_date, points, rebounds, assists, season,\n    avg"
).replace(
    "  round_even(a10 * 100, 0) / 100 + 0.0 AS ast_roll10\nFROM w",
    "  round_even(a10 * 100, 0) / 100 + 0.0 AS ast_roll10,\n  season\nFROM w",
)

SEASON_SUMMARY_BY_SEASON_SQL = (
    SEASON_SUMMARY_SQL.replace(
        "FROM stored_game_logs", f"FROM (SELECT *, {SEASON_EXPR_SQL} AS season FROM stored_game_logs)"
    )
    .replace("GROUP BY player_id", "GROUP BY player_id, season")
    .replace("AS min_avg\n", "AS min_avg,\n  season\n")
)


def rolling_stats_by_team_stint(game_logs: DataFrame) -> DataFrame:
    """Rolling means whose frames restart when a player's team changes.

    A stint is a maximal run of a player's games (by date, then game id) with
    the same team; a game whose team is unknown (NULL) stays in the current
    stint, and games before the first known team form stint 0 with a NULL
    team.  Adds ``team_id`` (the stint's team) and ``stint`` (0, 1, 2, ... per
    player).  All windows are partitioned by player, so this is one exchange.
    """
    w = _player_order(["player_id"])
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    team = F.last("team_id", ignorenulls=True).over(running)
    with_team = game_logs.select(*[c for c in game_logs.columns if c != "team_id"], team.alias("team_id"))
    changed = ~F.lag("team_id").over(w).eqNullSafe(F.col("team_id")) & F.lag("game_date").over(w).isNotNull()
    stints = with_team.withColumn("stint", F.sum(changed.cast("int")).over(running).cast("int"))
    rolled = with_rolling_means(stints, ["player_id", "stint"])
    return rolled.select(*schemas.ROLLING_COLUMNS, "team_id", "stint")


ROLLING_STATS_BY_TEAM_STINT_SQL = """
WITH t AS (
  SELECT *, last_value(team_id IGNORE NULLS) OVER (
           PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
         ) AS stint_team
  FROM stored_game_logs
),
c AS (
  SELECT *, CASE WHEN lag(game_date) OVER (PARTITION BY player_id ORDER BY game_date, game_id) IS NOT NULL
                  AND lag(stint_team) OVER (PARTITION BY player_id ORDER BY game_date, game_id) IS DISTINCT FROM stint_team
                 THEN 1 ELSE 0 END AS changed
  FROM t
),
s AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY player_id ORDER BY game_date, game_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS stint
  FROM c
),
w AS (
  SELECT player_id, game_date, points, rebounds, assists, stint_team, stint,
    avg(points)   OVER (PARTITION BY player_id, stint ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS p5,
    avg(rebounds) OVER (PARTITION BY player_id, stint ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS r5,
    avg(assists)  OVER (PARTITION BY player_id, stint ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS a5,
    avg(points)   OVER (PARTITION BY player_id, stint ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS p10,
    avg(rebounds) OVER (PARTITION BY player_id, stint ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS r10,
    avg(assists)  OVER (PARTITION BY player_id, stint ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS a10
  FROM s
)
SELECT player_id, game_date, points, rebounds, assists,
  round_even(p5 * 100, 0) / 100 + 0.0 AS pts_roll5,
  round_even(r5 * 100, 0) / 100 + 0.0 AS reb_roll5,
  round_even(a5 * 100, 0) / 100 + 0.0 AS ast_roll5,
  round_even(p10 * 100, 0) / 100 + 0.0 AS pts_roll10,
  round_even(r10 * 100, 0) / 100 + 0.0 AS reb_roll10,
  round_even(a10 * 100, 0) / 100 + 0.0 AS ast_roll10,
  stint_team AS team_id, stint
FROM w
"""


def monthly_consistency(game_logs: DataFrame) -> DataFrame:
    """Per player and game month ('YYYY-MM'): scored games, mean and spread of points.

    The same definitions and rounding as ``season_summary``, restricted to
    the points columns, so a month's coefficient of variation can be set
    beside the season's.
    """
    monthly = game_logs.withColumn("month", F.date_format("game_date", "yyyy-MM"))
    return season_summary(monthly, by=["month"]).select(
        "player_id", "month", "games_played", "pts_avg", "pts_std", "pts_consistency"
    )


MONTHLY_CONSISTENCY_SQL = """
SELECT player_id, strftime(game_date, '%Y-%m') AS month,
  CAST(count(points) AS INTEGER) AS games_played,
  round_even(avg(points) * 1000, 0) / 1000 + 0.0 AS pts_avg,
  round_even(stddev_samp(points) * 1000, 0) / 1000 + 0.0 AS pts_std,
  round_even(CASE WHEN avg(points) > 0 THEN stddev_samp(points) / avg(points) END * 1000, 0) / 1000 + 0.0 AS pts_consistency
FROM stored_game_logs
GROUP BY ALL
"""
