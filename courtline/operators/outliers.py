"""Hot and cold form labels: recent 5-game scoring against the season baseline.

z = (recent - mean) / (std / sqrt(5)) from the stored, rounded values (mean
and deviation to 3 places, the rolling mean to 2).  The label is decided on
the unrounded z, so a row may show 2.0 and still be 'normal'; a zero or
missing deviation, or a missing recent mean, gives a NULL z and 'normal'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions import classify_form, form_zscore, round_half_even
from courtline.operators import metrics

MIN_GAMES = 10


def score_form(baseline: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Label rows of ``baseline_with_form`` (or its fused equivalent)."""
    z = form_zscore("pts_roll5", "pts_avg", "pts_std")
    return (
        baseline.where(F.col("games_played") >= min_games)
        .select("player_id", "games_played", "pts_avg", F.col("pts_roll5").alias("pts_recent5"), z.alias("_z"))
        .select(
            "player_id",
            "games_played",
            "pts_avg",
            round_half_even("pts_recent5", 2).alias("pts_recent5"),
            round_half_even("_z", 3).alias("pts_zscore"),
            classify_form("_z").alias("status"),
        )
    )


def player_outliers_from_tables(summary: DataFrame, rolling: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Labels from stored summary and rolling tables, as a reader of those tables computes them.

    ``rolling`` needs ``game_id`` to break ties on a player's latest date; if
    it lacks it, the latest date alone decides (dates are unique per player).
    """
    form = metrics.latest_form(rolling)
    return score_form(metrics.baseline_with_form(summary, form), min_games)


def player_outliers(game_logs: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Labels straight from game_logs in one pass.

    The rolling window and the per-player aggregation share the exchange on
    ``player_id``: the summary statistics and the latest 5-game mean come out
    of a single aggregation over the windowed rows.
    """
    rolled = metrics.with_rolling_means(game_logs)
    per_player = rolled.groupBy("player_id").agg(
        *metrics.summary_aggregates(),
        F.max_by("pts_roll5", F.struct("game_date", "game_id")).alias("pts_roll5"),
    )
    baseline = per_player.select("player_id", *metrics.summary_columns(), "pts_roll5")
    return score_form(baseline, min_games).select(*schemas.OUTLIER_COLUMNS)


def status_counts(outliers: DataFrame) -> DataFrame:
    """Players scored, and how many are hot and cold."""
    return outliers.agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("status") == "hot").alias("hot"),
        F.count_if(F.col("status") == "cold").alias("cold"),
    )


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Players whose label differs between two states of the labels; a player without a row on one side has a NULL label there."""

    def side(labels: DataFrame, name: str) -> DataFrame:
        return labels.select("player_id", F.col("status").alias(f"{name}_status"), F.col("pts_zscore").alias(f"{name}_zscore"))

    both = side(before, "old").join(side(after, "new"), "player_id", "full_outer")
    changed = ~F.col("old_status").eqNullSafe(F.col("new_status"))
    return both.where(changed).select("player_id", "old_status", "new_status", "old_zscore", "new_zscore")


PLAYER_OUTLIERS_SQL = f"""
WITH b AS ({metrics.BASELINE_WITH_FORM_SQL}),
z AS (
  SELECT player_id, games_played, pts_avg, pts_roll5 AS pts_recent5,
         CASE WHEN pts_std <> 0 THEN (pts_roll5 - pts_avg) / (pts_std / sqrt(5)) END AS z
  FROM b WHERE games_played >= 10
)
SELECT player_id, games_played, pts_avg,
       round_even(pts_recent5 * 100, 0) / 100 + 0.0 AS pts_recent5,
       round_even(z * 1000, 0) / 1000 + 0.0 AS pts_zscore,
       CASE WHEN z >= 2 THEN 'hot' WHEN z <= -2 THEN 'cold' ELSE 'normal' END AS status
FROM z
"""

STATUS_COUNTS_SQL = f"""
SELECT count(*) AS scored,
       count(*) FILTER (WHERE status = 'hot') AS hot,
       count(*) FILTER (WHERE status = 'cold') AS cold
FROM ({PLAYER_OUTLIERS_SQL})
"""

PLAYER_OUTLIERS_BY_SEASON_SQL = f"""
WITH stored_game_logs AS (
  SELECT * FROM stored_game_logs WHERE game_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
)
SELECT * FROM ({PLAYER_OUTLIERS_SQL})
"""


def player_form_history(game_logs: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """The label each player had after every game, judged on games up to then.

    Per game row: the running count of scored games, the running mean and
    sample deviation of points (rounded to 3 places as in the summary), the
    5-game rolling mean (2 places), and the z-score and label computed from
    those exactly as ``player_outliers`` does.  Rows before the player's
    ``min_games``-th scored game have no z-score and the label 'unscored'.
    A player's last row therefore equals their ``player_outliers`` row.

    Running and rolling frames share one window specification, so the whole
    history is one exchange on ``player_id`` and one sort.
    """
    w = Window.partitionBy("player_id").orderBy("game_date", "game_id")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    rolled = metrics.with_rolling_means(game_logs).select(
        "player_id",
        "game_id",
        "game_date",
        "points",
        F.count("points").over(running).cast("int").alias("games_played"),
        round_half_even(F.avg("points").over(running), 3).alias("pts_avg"),
        round_half_even(F.stddev_samp("points").over(running), 3).alias("pts_std"),
        "pts_roll5",
    )
    z = form_zscore("pts_roll5", "pts_avg", "pts_std")
    scored = F.col("games_played") >= min_games
    return rolled.select(
        "player_id",
        "game_date",
        "points",
        "games_played",
        "pts_avg",
        F.col("pts_roll5").alias("pts_recent5"),
        F.when(scored, round_half_even(z, 3)).alias("pts_zscore"),
        F.when(scored, classify_form(z)).otherwise("unscored").alias("status"),
    )


PLAYER_FORM_HISTORY_SQL = f"""
WITH r AS ({metrics.ROLLING_STATS_SQL}),
h AS (
  SELECT r.player_id, r.game_date, r.points, r.pts_roll5,
    CAST(count(r.points) OVER w AS INTEGER) AS games_played,
    round_even(avg(r.points) OVER w * 1000, 0) / 1000 + 0.0 AS pts_avg,
    round_even(stddev_samp(r.points) OVER w * 1000, 0) / 1000 + 0.0 AS pts_std
  FROM r JOIN stored_game_logs g USING (player_id, game_date)
  WINDOW w AS (PARTITION BY r.player_id ORDER BY r.game_date, g.game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
z AS (
  SELECT *, CASE WHEN pts_std <> 0 THEN (pts_roll5 - pts_avg) / (pts_std / sqrt(5)) END AS z FROM h
)
SELECT player_id, game_date, points, games_played, pts_avg, pts_roll5 AS pts_recent5,
  CASE WHEN games_played >= 10 THEN round_even(z * 1000, 0) / 1000 + 0.0 END AS pts_zscore,
  CASE WHEN games_played < 10 THEN 'unscored' WHEN z >= 2 THEN 'hot' WHEN z <= -2 THEN 'cold' ELSE 'normal' END AS status
FROM z
"""


def form_streaks(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive games a player spent labelled hot or cold.

    From ``player_form_history``: consecutive games with the same label form
    one run (the difference of a row number per player and a row number per
    player and label is constant along a run).  One row per run: first and
    last game date, games, and the most extreme z-score of the run (highest
    for hot, lowest for cold).  Both windows are partitioned by player, so the
    runs need no exchange beyond the history's own.
    """
    by_player = Window.partitionBy("player_id").orderBy("game_date")
    by_label = Window.partitionBy("player_id", "status").orderBy("game_date")
    runs = history.select(
        "player_id",
        "status",
        "game_date",
        "pts_zscore",
        (F.row_number().over(by_player) - F.row_number().over(by_label)).alias("_run"),
    ).where(F.col("status").isin("hot", "cold"))
    return runs.groupBy("player_id", "status", "_run").agg(
        F.min("game_date").alias("start_date"),
        F.max("game_date").alias("end_date"),
        F.count(F.lit(1)).alias("games"),
        F.max("pts_zscore").alias("_max_z"),
        F.min("pts_zscore").alias("_min_z"),
    ).select(
        "player_id",
        "status",
        "start_date",
        "end_date",
        "games",
        F.when(F.col("status") == "hot", F.col("_max_z")).otherwise(F.col("_min_z")).alias("peak_zscore"),
    )


FORM_STREAKS_SQL = f"""
WITH h AS ({PLAYER_FORM_HISTORY_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date)
          - row_number() OVER (PARTITION BY player_id, status ORDER BY game_date) AS run
  FROM h
)
SELECT player_id, status, min(game_date) AS start_date, max(game_date) AS end_date, count(*) AS games,
       CASE WHEN status = 'hot' THEN max(pts_zscore) ELSE min(pts_zscore) END AS peak_zscore
FROM r WHERE status IN ('hot', 'cold')
GROUP BY player_id, status, run
"""
