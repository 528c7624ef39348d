"""Set-based merge of delivered game-log rows into the stored game_logs.

A key ``(game_id, player_id)`` present in the batch takes its five correctable
stats (minutes, points, rebounds, assists, plus_minus) from its latest
delivery, NULLs included, while the other 13 columns keep their first value:
the stored row when there is one, else the earliest delivery.  Keys only in
the stored table pass through.

The batch is first reduced to one row per key.  A batch of bounded size is
then broadcast, so the stored table streams through a hash join and is never
shuffled; past the bound both sides meet in one full outer join on the key.
A stream's batch past the bound is split by game: only games with many
deliveries are shuffled, the others are still broadcast.
Either way each stored row is merged with its key's delivery, so repeated or
NULL keys in the stored table give the same rows at any batch size.

``merge_deliveries`` also returns the ordering columns, so a streaming merge
can keep them with the table and apply batches one at a time, in any order
and any grouping, and still end where a single merge of all rows ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions import matchup_team, null_safe_differs
from courtline.operators.conform import CONFORMED_GAME_LOGS_SQL
from courtline.operators.joins import broadcast_if_small
from courtline.session import shared_dir

KEY = list(schemas.GAME_LOG_KEY)
STATE_COLUMNS = ("_kept_rank", "_kept_seq", "_last_rank", "_last_seq")


def _stored_side(stored: DataFrame) -> DataFrame:
    """Stored rows rank before every delivery for the kept columns and after none for the five."""
    cols = [F.col(c) for c in schemas.GAME_LOG_COLUMNS]
    if all(c in stored.columns for c in STATE_COLUMNS):
        # Files written before the table kept its ordering columns read NULL there.
        state = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in STATE_COLUMNS]
    else:
        zero = F.lit(0).cast("long")
        state = [zero.alias("_kept_rank"), zero.alias("_kept_seq"), zero.alias("_last_rank"), zero.alias("_last_seq")]
    return stored.select(*cols, *state)


# A delivery batch with at most this many rows is merged by
# broadcasting its per-key aggregate (about 200 bytes a key) to the tasks
# scanning the stored table, which is then never shuffled; larger batches
# use the shuffle merge.
BROADCAST_BATCH_ROWS = 500_000


# Orders rows without a seq before all others; min_by and max_by would skip a NULL.
_NO_SEQ = -(2**63)


def deliveries_by_key(batch: DataFrame) -> DataFrame:
    """Per delivered key: its first row's kept columns, its latest row's five stats.

    Rows are ordered by the plain ``seq`` while they are shuffled; the wider
    ordering columns that the merge compares are made from it afterwards.
    """
    none = F.lit(_NO_SEQ)
    rows = batch.withColumn("_seq", F.coalesce(F.col("seq").cast("long"), none))
    by_key = rows.groupBy(*KEY).agg(
        F.min_by(F.struct(*schemas.KEPT), "_seq").alias("_b_kept"),
        F.min("_seq").alias("_first"),
        F.max_by(F.struct(*schemas.CORRECTABLE), "_seq").alias("_b_corr"),
        F.max("_seq").alias("_last"),
        F.count(F.lit(1)).alias("_batch_rows"),
    )
    rank = F.lit(1).cast("long")
    return by_key.select(
        *KEY,
        "_b_kept",
        F.struct(rank.alias("_kept_rank"), F.nullif("_first", none).alias("_kept_seq")).alias("_b_kept_order"),
        "_b_corr",
        F.struct(rank.alias("_last_rank"), F.nullif("_last", none).alias("_last_seq")).alias("_b_last_order"),
        "_batch_rows",
    )


def _merge(stored_side: DataFrame, agg: DataFrame, how: str) -> DataFrame:
    """Stored rows joined to their key's delivery; with ``full_outer`` also the keys that only the batch has."""
    kept_order = F.struct("_kept_rank", "_kept_seq")
    last_order = F.struct("_last_rank", "_last_seq")
    joined = stored_side.withColumn("_in_stored", F.lit(True)).join(agg, KEY, how)
    in_stored = F.coalesce("_in_stored", F.lit(False))
    in_batch = F.col("_b_kept_order").isNotNull()
    take_kept = in_batch & (~in_stored | (F.col("_b_kept_order") < kept_order))
    take_last = in_batch & (~in_stored | (F.col("_b_last_order") >= last_order))

    def value(c: str) -> Column:
        if c in KEY:
            return F.col(c)
        if c in schemas.KEPT:
            return F.when(take_kept, F.col(f"_b_kept.{c}")).otherwise(F.col(c)).alias(c)
        return F.when(take_last, F.col(f"_b_corr.{c}")).otherwise(F.col(c)).alias(c)

    def order(taken: Column, delivered: str, c: str) -> Column:
        return F.when(taken, F.col(f"{delivered}.{c}")).otherwise(F.col(c)).alias(c)

    return joined.select(
        *[value(c) for c in schemas.GAME_LOG_COLUMNS],
        order(take_kept, "_b_kept_order", "_kept_rank"),
        order(take_kept, "_b_kept_order", "_kept_seq"),
        order(take_last, "_b_last_order", "_last_rank"),
        order(take_last, "_b_last_order", "_last_seq"),
        in_stored.alias("_in_stored"),
        in_batch.alias("_in_batch"),
        F.coalesce("_batch_rows", F.lit(0)).alias("_batch_rows"),
        (in_batch & (~in_stored | take_kept | (take_last & ~F.col("_b_corr").eqNullSafe(F.struct(*schemas.CORRECTABLE))))).alias("_changed"),
        F.when(in_stored, F.struct(*schemas.CORRECTABLE)).alias("_stored_correctable"),
    )


def _broadcast_merge(stored_side: DataFrame, agg: DataFrame) -> DataFrame:
    """Merge a small batch aggregate without shuffling the stored table.

    Stored rows stream past a broadcast of the aggregate; delivered keys the
    stored table lacks are found by a key-only semi join against the same
    broadcast and appended.  Stored keys are unique, so the keys found are at most
    as many as the batch's, and they need no shuffle either.
    """
    small = F.broadcast(agg)
    existing = stored_side.select(*KEY).join(small.select(*KEY), KEY, "left_semi")
    fresh = agg.join(F.broadcast(existing), KEY, "left_anti")
    return _merge(stored_side, small, "left").unionByName(_merge(stored_side.limit(0), fresh, "full_outer"))


def crowded_games(games: DataFrame) -> DataFrame | None:
    """The games of a batch whose deliveries are too many to broadcast; None if all deliveries fit.

    ``games`` holds each ``game_id`` of the batch once, with its ``rows``.  Games with the
    fewest rows, such as those that only late rows and corrections reach, are left out first.
    """
    size = F.floor(F.log2("rows"))
    room = BROADCAST_BATCH_ROWS
    for smallest, rows in games.groupBy(size.alias("size")).agg(F.sum("rows")).sort("size").collect():
        room -= rows
        if room < 0:
            return games.where(size >= smallest).select("game_id")
    return None


def merge_by_key(stored: DataFrame, by_key: DataFrame, batch: DataFrame, crowded: DataFrame | None) -> DataFrame:
    """``merge_deliveries`` that shuffles only the rows of the ``crowded`` games.

    ``by_key`` holds what ``deliveries_by_key`` gives for the other games of ``batch``.  It
    is broadcast, so stored rows of games that get few deliveries or none are not moved.
    """
    stored_side = _stored_side(stored)
    if crowded is None:
        return _broadcast_merge(stored_side, by_key)
    crowded = broadcast_if_small(crowded, BROADCAST_BATCH_ROWS)
    delivered = deliveries_by_key(batch.join(crowded, "game_id", "left_semi"))
    shuffled = _merge(stored_side.join(crowded, "game_id", "left_semi"), delivered, "full_outer")
    return _broadcast_merge(stored_side.join(crowded, "game_id", "left_anti"), by_key).unionByName(shuffled)


def aggregate_batch(batch: DataFrame) -> DataFrame:
    """The batch reduced to one row per key, checkpointed so it is computed once.

    The checkpoint goes to the session's shared checkpoint folder, which every
    executor can read, and cuts the lineage back to the landed files.
    """
    shared_dir(batch.sparkSession)
    return deliveries_by_key(batch).checkpoint(eager=True)


def merge_deliveries(
    stored: DataFrame, batch: DataFrame, broadcast_rows: int | None = BROADCAST_BATCH_ROWS, most_rows: int | None = None
) -> DataFrame:
    """Merge ``batch`` (conformed rows with ``seq``) into ``stored``.

    Returns the 20 game_logs columns plus the ordering state, ``_in_stored``,
    ``_in_batch``, ``_batch_rows`` (the key's rows in the batch), ``_changed``
    (the delivery brought a new row or another value) and
    ``_stored_correctable`` (the stored values of the five stats, for change
    reporting).  Callers select what they need; Catalyst
    prunes the columns nobody reads.

    A batch of at most ``broadcast_rows`` rows is reduced to one row per key,
    checkpointed (it is read twice) and broadcast; a larger one (or any, with
    ``broadcast_rows=None``) is joined in one shuffle.  Both give the same rows.
    The batch's rows are counted to decide, unless ``most_rows`` already bounds them.
    """
    stored_side = _stored_side(stored)
    if broadcast_rows is not None and (batch.count() if most_rows is None else most_rows) <= broadcast_rows:
        return _broadcast_merge(stored_side, aggregate_batch(batch))
    return _merge(stored_side, deliveries_by_key(batch), "full_outer")


def upsert_game_logs(
    stored: DataFrame, batch: DataFrame, broadcast_rows: int | None = BROADCAST_BATCH_ROWS
) -> DataFrame:
    """The merged game_logs: one row per key of ``stored`` or ``batch``."""
    return merge_deliveries(stored, batch, broadcast_rows).select(*schemas.GAME_LOG_COLUMNS)


def _changed(merged: DataFrame) -> Column:
    diff = F.lit(False)
    for c in schemas.CORRECTABLE:
        diff = diff | null_safe_differs(F.col(c), F.col(f"_stored_correctable.{c}"))
    return diff


def upsert_changes(
    stored: DataFrame, batch: DataFrame, broadcast_rows: int | None = BROADCAST_BATCH_ROWS
) -> DataFrame:
    """Each distinct key of ``batch``: 'inserted', 'updated' or 'unchanged' by the merge."""
    merged = merge_deliveries(stored, batch, broadcast_rows)
    return merged.where("_in_batch").select(
        *KEY,
        F.when(~F.col("_in_stored"), "inserted")
        .when(_changed(merged), "updated")
        .otherwise("unchanged")
        .alias("change"),
    )


def corrected_deliveries(conformed: DataFrame) -> DataFrame:
    """Keys whose first and last deliveries differ in a correctable stat.

    One aggregation per key over the conformed feed: the earliest and latest
    rows by ``seq`` (exact copies share a seq, so either copy serves).
    """
    five = F.struct(*schemas.CORRECTABLE)
    per_key = conformed.groupBy(*KEY).agg(
        F.count_distinct("seq").alias("deliveries"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by(five, "seq").alias("_first"),
        F.max_by(five, "seq").alias("_last"),
    )
    differs = F.lit(False)
    for c in schemas.CORRECTABLE:
        differs = differs | null_safe_differs(F.col(f"_first.{c}"), F.col(f"_last.{c}"))
    return per_key.where(differs).select(
        *KEY,
        "deliveries",
        "first_seq",
        "last_seq",
        F.col("_first.points").alias("first_points"),
        F.col("_last.points").alias("last_points"),
    )


# --- team id backfill ----------------------------------------------------------


def team_lookup(teams: DataFrame) -> DataFrame:
    """Smallest team id per abbreviation (abbreviations are not unique)."""
    if "team_id" not in teams.columns:
        teams = teams.select(F.col("id").alias("team_id"), "abbreviation")
    return teams.groupBy("abbreviation").agg(F.min("team_id").alias("_fill_team_id"))


def backfill_team_ids(logs: DataFrame, teams: DataFrame, flag_column: str | None = None) -> DataFrame:
    """Fill NULL team ids from the abbreviation at the start of ``matchup``.

    A non-null team id is never changed and an unmatched row stays NULL; the
    lookup has one row per abbreviation, so no row is multiplied.  Applying
    it twice equals applying it once.  With ``flag_column``, a boolean column
    of that name marks the rows this call filled.
    """
    lookup = broadcast_if_small(team_lookup(teams))
    token = matchup_team(F.col("matchup"))
    joined = logs.join(
        lookup,
        F.col("team_id").isNull() & (token == F.col("abbreviation")),
        "left",
    )
    cols = [
        F.coalesce(F.col("team_id"), F.col("_fill_team_id")).alias("team_id") if c == "team_id" else F.col(c)
        for c in logs.columns
    ]
    if flag_column:
        cols.append((F.col("team_id").isNull() & F.col("_fill_team_id").isNotNull()).alias(flag_column))
    return joined.select(*cols)


def unresolved_team_rows(backfilled: DataFrame) -> DataFrame:
    """Rows whose team id is still unknown after the backfill, with the matchup token."""
    return backfilled.where(F.col("team_id").isNull()).select(
        "game_id",
        "player_id",
        "seq",
        "matchup",
        matchup_team(F.col("matchup")).alias("token"),
    )


# --- reference SQL ----------------------------------------------------------------

def _pack(cols) -> str:
    return "struct_pack(" + ", ".join(f"{c} := {c}" for c in cols) + ")"


def merged_select_sql() -> str:
    out = []
    for c in schemas.GAME_LOG_COLUMNS:
        if c in KEY:
            out.append(f"coalesce(s.{c}, b.{c}) AS {c}")
        elif c in schemas.KEPT:
            out.append(f"CASE WHEN s.game_id IS NOT NULL THEN s.{c} ELSE b.kept.{c} END AS {c}")
        else:
            out.append(f"CASE WHEN b.game_id IS NOT NULL THEN b.corr.{c} ELSE s.{c} END AS {c}")
    return ",\n  ".join(out)


def batch_aggregate_sql(conformed_sql: str) -> str:
    return f"""
SELECT game_id, player_id,
  arg_min({_pack(schemas.KEPT)}, seq) AS kept,
  arg_max({_pack(schemas.CORRECTABLE)}, seq) AS corr
FROM ({conformed_sql}) GROUP BY game_id, player_id
"""


UPSERT_GAME_LOGS_SQL = f"""
WITH b AS ({batch_aggregate_sql(CONFORMED_GAME_LOGS_SQL)})
SELECT
  {merged_select_sql()}
FROM stored_game_logs s FULL OUTER JOIN b ON s.game_id = b.game_id AND s.player_id = b.player_id
"""

UPSERT_CHANGES_SQL = f"""
WITH b AS ({batch_aggregate_sql(CONFORMED_GAME_LOGS_SQL)})
SELECT b.game_id, b.player_id,
  CASE WHEN s.game_id IS NULL THEN 'inserted'
       WHEN {" OR ".join(f"b.corr.{c} IS DISTINCT FROM s.{c}" for c in schemas.CORRECTABLE)} THEN 'updated'
       ELSE 'unchanged' END AS change
FROM b LEFT JOIN stored_game_logs s ON s.game_id = b.game_id AND s.player_id = b.player_id
"""

CORRECTED_DELIVERIES_SQL = f"""
WITH k AS (
  SELECT game_id, player_id, count(DISTINCT seq) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
         arg_min({_pack(schemas.CORRECTABLE)}, seq) AS f, arg_max({_pack(schemas.CORRECTABLE)}, seq) AS l
  FROM ({CONFORMED_GAME_LOGS_SQL}) GROUP BY game_id, player_id
)
SELECT game_id, player_id, deliveries, first_seq, last_seq, f.points AS first_points, l.points AS last_points
FROM k WHERE {" OR ".join(f"f.{c} IS DISTINCT FROM l.{c}" for c in schemas.CORRECTABLE)}
"""

BACKFILL_TEAM_IDS_SQL = f"""
SELECT c.game_id, c.player_id, coalesce(c.team_id, t.fill) AS team_id,
  {", ".join("c." + col for col in schemas.CONFORMED_COLUMNS[3:])}
FROM ({CONFORMED_GAME_LOGS_SQL}) c
LEFT JOIN (SELECT abbreviation, min(id) AS fill FROM raw_teams GROUP BY abbreviation) t
  ON c.team_id IS NULL AND split_part(c.matchup, ' ', 1) = t.abbreviation
"""

UNRESOLVED_TEAM_ROWS_SQL = f"""
SELECT game_id, player_id, seq, matchup, split_part(matchup, ' ', 1) AS token
FROM ({BACKFILL_TEAM_IDS_SQL}) WHERE team_id IS NULL
"""
