"""Dashboard reports: leaderboards, player list and trend, hot/cold report.

A single top-k list is an ordered limit, which Spark plans as
``TakeOrderedAndProject``: every task keeps only its own k best rows and the
ranks are numbered over those k rows, so the whole input is never sorted.
Per-group lists (per board, per season) rank with ``row_number`` over a
partitioned window filtered to k, which Spark plans with a
``WindowGroupLimit`` before the exchange, so each task forwards at most k
rows per group.  Ties go to the lower player id and a NULL measure ranks
after every value, so results do not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import season_bounds
from courtline.operators import metrics, outliers
from courtline.operators.dimensions import players_dimension

MIN_LEADERBOARD_GAMES = 40
MIN_CONSISTENT_POINTS = 15.0
TOP_K = 10


def _names(players: DataFrame) -> DataFrame:
    if "player_id" not in players.columns:
        players = players_dimension(players)
    return players.select("player_id", "full_name")


def leaderboard_base(summary: DataFrame, players: DataFrame, min_games: int = MIN_LEADERBOARD_GAMES) -> DataFrame:
    """Players with ``min_games`` or more scored games and their averages.

    Players missing from the list drop out (inner join on the id).
    Extra grouping columns of ``summary`` (such as ``season``) are kept.
    """
    extra = [c for c in summary.columns if c not in metrics.SUMMARY_OUTPUT]
    return (
        summary.where(F.col("games_played") >= min_games)
        .join(_names(players), "player_id", "inner")
        .select(
            "player_id",
            "full_name",
            "games_played",
            "pts_avg",
            "reb_avg",
            "ast_avg",
            "pts_consistency",
            *extra,
        )
    )


def top_k(
    df: DataFrame,
    measure: str,
    k: int = TOP_K,
    descending: bool = True,
    partition: list[str] | None = None,
) -> DataFrame:
    """``df`` ranked by ``measure``, keeping ranks 1..k (per ``partition`` if given)."""
    order = [F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last(), F.col("player_id").asc()]
    if not partition:
        top = df.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_scorers(base: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(base, "pts_avg", k).select("player_id", "full_name", "pts_avg", "rank")


def top_rebounders(base: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(base, "reb_avg", k).select("player_id", "full_name", "reb_avg", "rank")


def top_playmakers(base: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(base, "ast_avg", k).select("player_id", "full_name", "ast_avg", "rank")


def most_consistent(base: DataFrame, k: int = TOP_K, min_points: float = MIN_CONSISTENT_POINTS) -> DataFrame:
    """Lowest coefficients of variation among qualified players scoring ``min_points``+."""
    scorers = base.where(F.col("pts_avg") >= min_points)
    return top_k(scorers, "pts_consistency", k, descending=False).select(
        "player_id", "full_name", "pts_avg", "pts_consistency", "rank"
    )


BOARDS = (
    ("top_scorers", "pts_avg", True, None),
    ("top_rebounders", "reb_avg", True, None),
    ("top_playmakers", "ast_avg", True, None),
    ("most_consistent", "pts_consistency", False, MIN_CONSISTENT_POINTS),
)


def leaderboards(base: DataFrame, k: int = TOP_K, partition: list[str] | None = None) -> DataFrame:
    """All four leaderboards in one result: board, rank, player, value.

    The base is expanded once into (board, value) rows and ranked by one
    window partitioned by board (and ``partition``), so the four lists share
    one scan, one exchange and one sort.
    """
    partition = list(partition or [])
    entries = []
    for board, measure, descending, min_points in BOARDS:
        qualifies = F.lit(True) if min_points is None else F.col("pts_avg") >= min_points
        # Ascending boards negate the measure so one descending order ranks all.
        value = F.col(measure) if descending else -F.col(measure)
        entries.append(
            F.when(
                qualifies,
                F.struct(F.lit(board).alias("board"), F.col(measure).alias("value"), value.alias("_key")),
            )
        )
    exploded = base.select(
        *partition, "player_id", "full_name", F.explode(F.array(*entries)).alias("_e")
    ).where(F.col("_e").isNotNull())
    flat = exploded.select(
        *partition, F.col("_e.board").alias("board"), "player_id", "full_name",
        F.col("_e.value").alias("value"), F.col("_e._key").alias("_key"),
    )
    w = Window.partitionBy(*partition, "board").orderBy(F.col("_key").desc_nulls_last(), F.col("player_id").asc())
    ranked = flat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*partition, "board", F.col("rank").cast("int"), "player_id", "full_name", "value")


def player_list(game_logs: DataFrame, players: DataFrame) -> DataFrame:
    """Listed players with at least one game, by name (binary order), then id.

    The fact side is reduced to distinct ids (partially on the map side)
    before the semi join, so only one row per player crosses the shuffle.
    """
    ids = game_logs.select("player_id").distinct()
    return (
        _names(players)
        .join(ids, "player_id", "left_semi")
        .orderBy(F.col("full_name").asc(), F.col("player_id").asc())
    )


def player_trend(game_logs: DataFrame, player_id: int | None = None) -> DataFrame:
    """One player's points beside their 5- and 10-game means, in date order.

    The player filter is applied before the window; on ``player_id`` it
    passes through the window into the scan.  Without an id, the smallest
    id in game_logs is used (a scalar subquery, evaluated inside Spark).
    """
    if player_id is None:
        target = game_logs.select(F.min("player_id")).scalar()
    else:
        target = F.lit(player_id).cast("long")
    one = game_logs.where(F.col("player_id") == target)
    return (
        metrics.rolling_stats(one)
        .select("game_date", "points", "pts_roll5", "pts_roll10")
        .orderBy("game_date")
    )


def resolve_player(listed: DataFrame, name: str | None = None) -> DataFrame:
    """The smallest player id with exactly this display name (one row or none).

    ``listed`` is a ``player_list`` result; without a name, its first name is used.
    """
    if name is None:
        first = listed.agg(F.min(F.struct("full_name", "player_id")).alias("_f")).select("_f.full_name")
        target = first.scalar()
    else:
        target = F.lit(name)
    return (
        listed.where(F.col("full_name") == target)
        .groupBy("full_name")
        .agg(F.min("player_id").alias("player_id"))
        .select("player_id", "full_name")
    )


def hot_cold_report(labels: DataFrame, players: DataFrame) -> DataFrame:
    """Hot and cold players with baseline, recent form and z, highest z first."""
    return (
        labels.where(F.col("status") != "normal")
        .join(_names(players), "player_id", "inner")
        .select("player_id", "full_name", "pts_avg", "pts_recent5", "pts_zscore", "status")
        .orderBy(F.col("pts_zscore").desc(), F.col("player_id").asc())
    )


def season_rows(game_logs: DataFrame, season: str) -> DataFrame:
    """Rows of one 'YYYY-YY' season, as a date range the Parquet scan can prune by."""
    if len(season) != 7 or not season[:4].isdigit() or season[4] != "-":
        return game_logs.where(F.lit(False))
    first, last = season_bounds(season)
    expected = f"{season[:4]}-{(int(season[:4]) + 1) % 100:02d}"
    if season != expected:
        return game_logs.where(F.lit(False))
    return game_logs.where(F.col("game_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


LEADERBOARD_BASE_SQL = f"""
SELECT s.player_id, p.full_name, s.games_played, s.pts_avg, s.reb_avg, s.ast_avg, s.pts_consistency
FROM ({metrics.SEASON_SUMMARY_SQL}) s JOIN raw_players p ON s.player_id = p.id
WHERE s.games_played >= 40
"""


def _top_sql(measure: str, direction: str, where: str = "") -> str:
    cols = "player_id, full_name, pts_avg, pts_consistency" if measure == "pts_consistency" else f"player_id, full_name, {measure}"
    return f"""
SELECT {cols}, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY {measure} {direction} NULLS LAST, player_id) AS rank
  FROM ({LEADERBOARD_BASE_SQL}) b {where}
) WHERE rank <= 10
"""


TOP_SCORERS_SQL = _top_sql("pts_avg", "DESC")
TOP_REBOUNDERS_SQL = _top_sql("reb_avg", "DESC")
TOP_PLAYMAKERS_SQL = _top_sql("ast_avg", "DESC")
MOST_CONSISTENT_SQL = _top_sql("pts_consistency", "ASC", "WHERE pts_avg >= 15")

LEADERBOARDS_SQL = f"""
SELECT 'top_scorers' AS board, rank, player_id, full_name, pts_avg AS value FROM ({TOP_SCORERS_SQL})
UNION ALL SELECT 'top_rebounders', rank, player_id, full_name, reb_avg FROM ({TOP_REBOUNDERS_SQL})
UNION ALL SELECT 'top_playmakers', rank, player_id, full_name, ast_avg FROM ({TOP_PLAYMAKERS_SQL})
UNION ALL SELECT 'most_consistent', rank, player_id, full_name, pts_consistency FROM ({MOST_CONSISTENT_SQL})
"""

PLAYER_LIST_SQL = """
SELECT id AS player_id, full_name FROM raw_players
WHERE id IN (SELECT player_id FROM stored_game_logs)
ORDER BY full_name, player_id
"""

PLAYER_TREND_SQL = f"""
SELECT game_date, points, pts_roll5, pts_roll10 FROM ({metrics.ROLLING_STATS_SQL})
WHERE player_id = (SELECT min(player_id) FROM stored_game_logs)
ORDER BY game_date
"""

RESOLVE_PLAYER_SQL = f"""
WITH l AS ({PLAYER_LIST_SQL}),
n AS (SELECT full_name FROM l ORDER BY full_name, player_id LIMIT 1)
SELECT min(player_id) AS player_id, full_name FROM l WHERE full_name = (SELECT full_name FROM n) GROUP BY full_name
"""

HOT_COLD_REPORT_SQL = f"""
SELECT o.player_id, p.full_name, o.pts_avg, o.pts_recent5, o.pts_zscore, o.status
FROM ({outliers.PLAYER_OUTLIERS_SQL}) o JOIN raw_players p ON o.player_id = p.id
WHERE o.status <> 'normal'
ORDER BY o.pts_zscore DESC, o.player_id
"""

LEADERBOARDS_BY_SEASON_SQL = f"""
WITH s AS ({metrics.SEASON_SUMMARY_BY_SEASON_SQL}),
b AS (
  SELECT s.season, s.player_id, p.full_name, s.pts_avg, s.reb_avg, s.ast_avg, s.pts_consistency
  FROM s JOIN raw_players p ON s.player_id = p.id WHERE s.games_played >= 40
),
e AS (
  SELECT season, 'top_scorers' AS board, player_id, full_name, pts_avg AS value, pts_avg AS k FROM b
  UNION ALL SELECT season, 'top_rebounders', player_id, full_name, reb_avg, reb_avg FROM b
  UNION ALL SELECT season, 'top_playmakers', player_id, full_name, ast_avg, ast_avg FROM b
  UNION ALL SELECT season, 'most_consistent', player_id, full_name, pts_consistency, -pts_consistency FROM b
    WHERE pts_avg >= 15
)
SELECT season, board, CAST(rank AS INTEGER) AS rank, player_id, full_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY season, board ORDER BY k DESC NULLS LAST, player_id) AS rank FROM e
) WHERE rank <= 10
"""
