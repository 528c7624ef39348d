"""Conforming the landed game-log feed to the stored game_logs shape.

The feed keeps its upper-case names and text-typed dates and minutes; this
module renames, whitelists and coerces it in one projection, filters it to a
season and to the active roster, and applies the validation gate the loader
runs before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions import (
    coerce_minutes,
    is_plain_decimal,
    parse_game_date,
    try_parse_game_date,
)
from courtline.operators.dimensions import active_players, players_dimension
from courtline.operators.joins import broadcast_if_small
from courtline.sources.landed import files_missing_columns


class MissingColumnError(ValueError):
    """The feed lacks a column the stored table needs."""


def missing_feed_columns(raw: DataFrame) -> list[str]:
    present = set(raw.columns)
    return [c for c in schemas.REQUIRED_FEED_COLUMNS if c not in present]


def conform_game_logs(raw: DataFrame) -> DataFrame:
    """Rename, whitelist and type the feed; one output row per input row.

    ``Team_ID`` may be absent (then all NULL); any other mapped column missing
    raises ``MissingColumnError``.  A date that does not parse fails the job
    when the rows are computed.  ``season`` and ``seq`` pass through.
    """
    missing = missing_feed_columns(raw)
    if missing:
        raise MissingColumnError(f"game-log feed lacks required columns: {missing}")
    present = set(raw.columns)
    out = []
    for source, target in schemas.GAME_LOG_COLUMN_MAP.items():
        field = schemas.GAME_LOGS[target]
        if source not in present:
            expr = F.lit(None).cast(field.dataType)
        elif target == "game_date":
            expr = parse_game_date(source)
        elif target == "minutes":
            expr = coerce_minutes(source)
        else:
            expr = F.col(source).cast(field.dataType)
        out.append(expr.alias(target))
    for extra, dtype in (("season", "string"), ("seq", "long")):
        out.append((F.col(extra) if extra in present else F.lit(None)).cast(dtype).alias(extra))
    return raw.select(*out)


def season_game_logs(conformed: DataFrame, season: str = "2024-25") -> DataFrame:
    """Conformed rows of one season, by the landed files' season value.

    On a ``season=...`` folder layout the filter prunes whole partitions.
    """
    return conformed.where(F.col("season") == F.lit(season))


def roster_semi_join(conformed: DataFrame, players: DataFrame) -> DataFrame:
    """Keep rows of players listed as active; rows are never multiplied.

    ``players`` is the raw list or the players dimension.  A left-semi join
    only needs the active ids; they are broadcast after a bounded count (a
    player list is small), so the feed is filtered where it is read and never
    shuffled; past the bound the join falls back to a shuffle join.
    """
    ids = broadcast_if_small(active_players(players))
    return conformed.join(ids, "player_id", "left_semi").select(*conformed.columns)


def dropped_inactive_rows(conformed: DataFrame, players: DataFrame) -> DataFrame:
    """The conformed rows the roster filter drops, each with its reason.

    'unlisted' when no player row has that id, else 'inactive'.
    """
    if "player_id" not in players.columns:
        players = players_dimension(players)
    listed = broadcast_if_small(
        players.select("player_id", F.coalesce(F.col("is_active"), F.lit(False)).alias("_active"))
    )
    joined = conformed.select("game_id", "player_id", "seq").join(listed, "player_id", "left")
    return joined.where(~F.coalesce(F.col("_active"), F.lit(False))).select(
        "game_id",
        "player_id",
        "seq",
        F.when(F.col("_active").isNull(), "unlisted").otherwise("inactive").alias("reason"),
    )


# Rules of the validation gate, in report order.
VALIDATION_RULES = ("missing_column", "bad_date", "null_key", "too_long", "bad_minutes")
INFORMATIONAL_RULES = ("bad_minutes",)


def rule_counts(raw: DataFrame) -> list[Column]:
    """For each rule, the number of feed rows that break it, as aggregates over the feed."""
    present = set(raw.columns)
    missing = F.lit(bool(missing_feed_columns(raw)))

    def col_or_null(name: str):
        return F.col(name) if name in present else F.lit(None).cast("string")

    date = col_or_null("GAME_DATE")
    bad_date = date.isNull() | try_parse_game_date(date).isNull()
    null_key = col_or_null("Game_ID").isNull() | col_or_null("Player_ID").isNull()
    too_long = F.lit(False)
    for name, limit in schemas.GAME_LOG_FEED_LIMITS.items():
        too_long = too_long | F.coalesce(F.char_length(col_or_null(name)) > limit, F.lit(False))
    minutes = col_or_null("MIN")
    bad_minutes = minutes.isNotNull() & ~F.coalesce(is_plain_decimal(minutes), F.lit(False))

    broken = (missing, bad_date, null_key, too_long, bad_minutes)
    return [F.count_if(rows).alias(rule) for rule, rows in zip(VALIDATION_RULES, broken)]


def validate_raw_game_logs(raw: DataFrame) -> DataFrame:
    """One row per rule with the number of feed rows that break it.

    A single aggregation pass over the feed computes all rules.  ``passed`` is
    true when nothing breaks a rule; ``bad_minutes`` is informational and
    always passes.
    """
    counts = raw.agg(*rule_counts(raw))
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("long").alias("failed_rows"))
                    for rule in VALIDATION_RULES
                ]
            )
        )
    )
    return stacked.select(
        "rule",
        "failed_rows",
        ((F.col("failed_rows") == 0) | F.col("rule").isin(*INFORMATIONAL_RULES)).alias("passed"),
    )


class ValidationError(RuntimeError):
    """The landed feed failed the validation gate."""


def enforce_complete_files(raw: DataFrame) -> None:
    """Stop a load in which a file lacks a required column, before its NULLs replace stored values."""
    if missing := files_missing_columns(raw):
        raise MissingColumnError(f"landed files lack required columns: {missing[:20]}")


def enforce_rules(failed_rows: dict[str, int]) -> None:
    """Stop the load when rows break a rule that isn't informational."""
    failed = {rule: n for rule, n in failed_rows.items() if n and rule in VALIDATION_RULES and rule not in INFORMATIONAL_RULES}
    if failed:
        raise ValidationError("game-log feed failed validation: " + ", ".join(f"{rule}={n}" for rule, n in failed.items()))


def enforce_validation(report: DataFrame) -> None:
    """Stop the load when a rule of the report does not pass (collects at most five rows)."""
    enforce_rules({r["rule"]: r["failed_rows"] for r in report.collect()})


def validate_feed(raw: DataFrame) -> int:
    """Stop a load whose feed breaks a rule or has a file without a required column; returns the feed's rows.

    The rules are counted while the files' columns are, so the feed is read once.
    """
    counted = Observation()
    missing = files_missing_columns(raw.observe(counted, F.count(F.lit(1)).alias("rows"), *rule_counts(raw)))
    found = counted.get
    enforce_rules(found)
    if missing:
        raise MissingColumnError(f"landed files lack required columns: {missing[:20]}")
    return int(found.get("rows") or 0)


_CONFORMED_SELECT = """
    Game_ID AS game_id,
    Player_ID AS player_id,
    Team_ID AS team_id,
    CAST(strptime(GAME_DATE, '%b %d, %Y') AS DATE) AS game_date,
    MATCHUP AS matchup,
    WL AS win_loss,
    CASE WHEN regexp_full_match(trim("MIN"), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         THEN CAST(trim("MIN") AS DOUBLE) END AS minutes,
    PTS AS points, REB AS rebounds, AST AS assists, STL AS steals, BLK AS blocks,
    TOV AS turnovers, FGM AS field_goals_made, FGA AS field_goals_att,
    FG3M AS three_pointers_made, FG3A AS three_pointers_att,
    FTM AS free_throws_made, FTA AS free_throws_att, PLUS_MINUS AS plus_minus,
    season, seq
"""

CONFORMED_GAME_LOGS_SQL = f"SELECT {_CONFORMED_SELECT} FROM raw_game_logs"

SEASON_GAME_LOGS_SQL = f"SELECT * FROM ({CONFORMED_GAME_LOGS_SQL}) c WHERE season = '2024-25'"

ROSTER_GAME_LOGS_SQL = f"""
SELECT c.* FROM ({CONFORMED_GAME_LOGS_SQL}) c
WHERE c.player_id IN (SELECT id FROM raw_players WHERE is_active)
"""

DROPPED_INACTIVE_ROWS_SQL = f"""
SELECT c.game_id, c.player_id, c.seq,
       CASE WHEN p.id IS NULL THEN 'unlisted' ELSE 'inactive' END AS reason
FROM ({CONFORMED_GAME_LOGS_SQL}) c LEFT JOIN raw_players p ON c.player_id = p.id
WHERE NOT coalesce(p.is_active, false)
"""

VALIDATION_SQL = """
WITH r AS (
  SELECT
    count(*) FILTER (WHERE GAME_DATE IS NULL OR try_strptime(GAME_DATE, '%b %d, %Y') IS NULL) AS bad_date,
    count(*) FILTER (WHERE Game_ID IS NULL OR Player_ID IS NULL) AS null_key,
    count(*) FILTER (WHERE coalesce(length(Game_ID) > 20, false) OR coalesce(length(MATCHUP) > 20, false)
                        OR coalesce(length(WL) > 1, false)) AS too_long,
    count(*) FILTER (WHERE "MIN" IS NOT NULL
                       AND NOT regexp_full_match(trim("MIN"), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) AS bad_minutes
  FROM raw_game_logs
)
SELECT 'missing_column' AS rule, CAST(0 AS BIGINT) AS failed_rows, true AS passed FROM r
UNION ALL SELECT 'bad_date', bad_date, bad_date = 0 FROM r
UNION ALL SELECT 'null_key', null_key, null_key = 0 FROM r
UNION ALL SELECT 'too_long', too_long, too_long = 0 FROM r
UNION ALL SELECT 'bad_minutes', bad_minutes, true FROM r
"""
