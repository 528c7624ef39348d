"""Jobs that write the stored tables: reference load, game-log load, metrics,
outlier labels, the dashboard snapshot and the whole daily refresh.

Every write goes through ``Warehouse``: a new version folder, checks counted
while the rows are written, and a commit only when they pass.  A failed check
or a stop part way therefore leaves each table with its previous contents.
Jobs that depend on an earlier table read it back from storage, which cuts
the lineage between steps and lets a restarted run pick up where it stopped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas
from courtline.operators import checks, conform, deliveries, dimensions, merge, metrics, outliers, reports, teams
from courtline.operators.joins import broadcast_if_small
from courtline.session import shared_dir
from courtline.sources import FeedPaths, Warehouse
from courtline.sources.warehouse import IntegrityError

COUNTS_SCHEMA = "table_name string, rows bigint"

# game_logs files are written in this order, so Parquet row-group statistics
# on player_id let a per-player read skip most of each file.
PLAYER_ORDER = ["player_id", "game_date"]


def _counts(spark: SparkSession, rows: list[tuple[str, int]], schema: str = COUNTS_SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _too_long(limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for column, limit in limits.items():
        cond = cond | F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False))
    return cond


# Stored tables of games are split by game month, so that a stream can replace
# the months it touches.  Besides its own columns game_logs keeps which delivery
# each value came from.
MONTH = "_month"
LOG_STATE = T.StructType(list(schemas.GAME_LOGS.fields) + [T.StructField(c, T.LongType()) for c in merge.STATE_COLUMNS])


def game_month(date_col: str = "game_date") -> Column:
    """Partition value of a game row: 'YYYY-MM', or 'none' without a date."""
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit("none"))


# --- dimensions --------------------------------------------------------------------------


def write_teams(wh: Warehouse, raw_teams: DataFrame, tag: str | None = None):
    dim = dimensions.teams_dimension(raw_teams)
    checks.enforce(checks.key_violations(dim, "teams", ["team_id"]), "teams key")
    return wh.write(
        "teams", dim, tag, columns=[f.name for f in schemas.TEAMS.fields],
        checks={"too_long": _too_long(schemas.TEAM_LIMITS)},
    )


def write_players(wh: Warehouse, raw_players: DataFrame, tag: str | None = None):
    dim = dimensions.players_dimension(raw_players)
    checks.enforce(checks.key_violations(dim, "players", ["player_id"]), "players key")
    return wh.write(
        "players", dim, tag, columns=[f.name for f in schemas.PLAYERS.fields],
        checks={"too_long": _too_long(schemas.PLAYER_LIMITS)},
    )


def load_reference_data(
    spark: SparkSession, feeds: FeedPaths, wh: Warehouse, tag: str | None = None, cascade: bool = True
) -> DataFrame:
    """Replace teams and players from the landed lists.

    With ``cascade`` (the default, as the stored schema's references imply)
    game_logs is emptied too; derived tables are left as they are.
    """
    t = write_teams(wh, feeds.teams(spark), tag)
    p = write_players(wh, feeds.players(spark), tag)
    if cascade:
        wh.write_empty("game_logs", schemas.GAME_LOGS, tag)
    return _counts(spark, [("teams", t.rows), ("players", p.rows)])


# --- game logs ---------------------------------------------------------------------------------


@dataclass
class LoadReport:
    rows_loaded: int
    rows_backfilled: int
    rows_written: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.rows_loaded, self.rows_backfilled, self.rows_written)],
            "rows_loaded bigint, rows_backfilled bigint, rows_written bigint",
        )


def merged_game_logs(stored: DataFrame, batch: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Merge ``batch`` into ``stored`` and fill missing team ids.

    Adds ``_filled`` (this backfill set the team id), ``_in_batch`` and
    ``_team_known`` (the team id is a listed team) for checks and audits.
    """
    return filled_game_logs(merge.merge_deliveries(stored, batch), teams_df)


def filled_game_logs(merged: DataFrame, teams_df: DataFrame, players_df: DataFrame | None = None) -> DataFrame:
    """Merged rows with team ids filled and the flags used by checks and audits.

    ``_team_known`` (and, with ``players_df``, ``_player_known``) mark rows
    whose reference is a listed team (player); both lists are broadcast after
    a bounded count.
    """
    filled = merge.backfill_team_ids(merged, teams_df, flag_column="_filled")
    team_ids = teams_df.select(F.col("team_id") if "team_id" in teams_df.columns else F.col("id").alias("team_id"))
    known = broadcast_if_small(team_ids.distinct().withColumn("_team_known", F.lit(True)))
    out = filled.join(known, "team_id", "left")
    if players_df is not None:
        ids = players_df.select(F.col("player_id") if "player_id" in players_df.columns else F.col("id").alias("player_id"))
        listed = broadcast_if_small(ids.distinct().withColumn("_player_known", F.lit(True)))
        out = out.join(listed, "player_id", "left")
    return out


def game_log_checks(check_players: bool = False) -> dict[str, Column]:
    """Violations that must stop a game_logs write."""
    checks_ = {
        "null_key": F.col("game_id").isNull() | F.col("player_id").isNull(),
        "unknown_team": F.col("team_id").isNotNull() & F.col("_team_known").isNull(),
        "too_long": _too_long({"game_id": 20, "matchup": 20, "win_loss": 1}),
    }
    if check_players:
        checks_["unknown_player"] = F.col("_player_known").isNull()
    return checks_


def load_game_logs(
    spark: SparkSession,
    feeds: FeedPaths,
    wh: Warehouse,
    stored: DataFrame | None = None,
    tag: str | None = None,
    players: DataFrame | None = None,
    teams_df: DataFrame | None = None,
    validate: bool = True,
    check_players: bool = False,
    season: str | None = None,
    feed_rows: int | None = None,
) -> LoadReport:
    """The ingestion job: validate, conform, keep active players, merge, backfill, write.

    With ``season`` ('YYYY-YY') only that season's deliveries are merged.
    A feed that was validated before comes with ``validate=False`` and its
    number of rows, which tells whether the batch is small.
    ``stored`` defaults to the warehouse's current game_logs.  The new table
    goes to a new location and replaces the old one only when its checks
    pass: keys present, team references listed, lengths within limits and,
    with ``check_players``, every player listed (off by default because a
    stored table may keep rows of players no longer on the list).  The backfill and write counts are observed in the write's final
    stage, where Spark applies each partition's metrics once, and so are the
    loaded rows: the feed is read once to validate it and once to merge it.
    """
    raw = feeds.game_logs(spark)
    most_rows = conform.validate_feed(raw) if validate else feed_rows
    players = players if players is not None else feeds.players(spark)
    teams_df = teams_df if teams_df is not None else feeds.teams(spark)
    if stored is None:
        stored = wh.read("game_logs", LOG_STATE)

    delivered = conform.conform_game_logs(raw)
    if season is not None:
        delivered = conform.season_game_logs(delivered, season)
    batch = conform.roster_semi_join(delivered, players)
    merged = merge.merge_deliveries(stored, batch, most_rows=most_rows)
    result = filled_game_logs(merged, teams_df, players if check_players else None)
    counted = Observation()
    result = result.observe(counted, F.count_if(F.col("_filled")).alias("filled"), F.sum("_batch_rows").alias("loaded"))
    commit = wh.write(
        "game_logs", result.withColumn(MONTH, game_month()), tag, columns=LOG_STATE.names, checks=game_log_checks(check_players),
        sort_within=PLAYER_ORDER, partition_by=MONTH,
    )
    found = counted.get
    return LoadReport(int(found.get("loaded") or 0), int(found.get("filled") or 0), commit.rows)


# --- metrics and outliers -------------------------------------------------------------------------


def write_rolling(wh: Warehouse, rolling: DataFrame, tag: str | None, replace: list[str] | None = None, commit: bool = True):
    """Write rolling stats by game month; a violated rolling key surfaces as ``IntegrityError``, nothing committed."""
    table = "player_rolling_stats"
    try:
        return wh.write(
            table, rolling.withColumn(MONTH, game_month()), tag, columns=schemas.ROLLING_COLUMNS,
            partition_by=MONTH, replace=replace, commit=commit,
        )
    except IntegrityError:
        raise
    except Exception as exc:
        if "rolling key violated" in str(exc):
            raise IntegrityError(f"{table} not written: {str(exc).splitlines()[0][:300]}") from exc
        raise


def compute_metrics(
    spark: SparkSession, wh: Warehouse, game_logs: DataFrame | None = None, tag: str | None = None
) -> DataFrame:
    """Rebuild player_rolling_stats and player_season_summary from game_logs.

    The rolling key (player_id, game_date) is checked inside the rolling pass:
    a NULL player or date, or a repeated date, fails that write.  Both tables are
    written before either is committed, so a failure leaves both old ones.
    """
    logs = game_logs if game_logs is not None else wh.read("game_logs", schemas.GAME_LOGS)
    r = write_rolling(wh, metrics.rolling_stats(logs), tag, commit=False)
    s = wh.write("player_season_summary", metrics.season_summary(logs), tag, columns=schemas.SUMMARY_COLUMNS, commit=False)
    wh.publish({"player_rolling_stats": r, "player_season_summary": s})
    return _counts(spark, [("player_rolling_stats", r.rows), ("player_season_summary", s.rows)])


def detect_outliers(
    spark: SparkSession, wh: Warehouse, game_logs: DataFrame | None = None, tag: str | None = None
):
    """Write player_outliers, replacing the previous table.

    From the stored summary and rolling tables when ``game_logs`` is not
    given (the rolling scan reads three columns and needs no sort), else in
    one pass over ``game_logs``.
    """
    if game_logs is None:
        labels = outliers.player_outliers_from_tables(
            wh.read("player_season_summary", schemas.PLAYER_SEASON_SUMMARY),
            wh.read("player_rolling_stats", schemas.PLAYER_ROLLING_STATS),
        )
    else:
        labels = outliers.player_outliers(game_logs)
    return wh.write(
        "player_outliers", labels, tag, columns=schemas.OUTLIER_COLUMNS,
        checks={"null_key": F.col("player_id").isNull()},
    )


def refresh_metrics_and_labels(spark: SparkSession, wh: Warehouse, tag: str | None = None) -> None:
    """Bring rolling stats, season summary and labels up to date with the stored game_logs, all three or none.

    All are written before the first one is published, so a repeated or missing
    game date leaves the three tables as they were.
    """
    logs = wh.read("game_logs", schemas.GAME_LOGS)
    written = {
        "player_rolling_stats": write_rolling(wh, metrics.rolling_stats(logs), tag, commit=False),
        "player_season_summary": wh.write(
            "player_season_summary", metrics.season_summary(logs), tag, columns=schemas.SUMMARY_COLUMNS, commit=False
        ),
        "player_outliers": wh.write(
            "player_outliers", outliers.player_outliers(logs), tag, columns=schemas.OUTLIER_COLUMNS,
            checks={"null_key": F.col("player_id").isNull()}, commit=False,
        ),
    }
    wh.publish(written)


def label_changes_after_load(spark: SparkSession, feeds: FeedPaths, wh: Warehouse, stored: DataFrame | None = None) -> DataFrame:
    """Load the landed feed, refresh the metrics and labels, and return the players whose label changed.

    The labels before the load are written too, since the load replaces the
    game logs that they come from.
    """
    before = outliers.player_outliers(stored if stored is not None else wh.read("game_logs", schemas.GAME_LOGS))
    wh.write("player_outliers_before", before, columns=schemas.OUTLIER_COLUMNS)
    load_game_logs(spark, feeds, wh, stored=stored)
    refresh_metrics_and_labels(spark, wh)
    return outliers.label_changes(
        wh.read("player_outliers_before", schemas.PLAYER_OUTLIERS), wh.read("player_outliers", schemas.PLAYER_OUTLIERS)
    )


def quarantine_box_scores(spark: SparkSession, feeds: FeedPaths, wh: Warehouse, tag: str | None = None) -> DataFrame:
    """Store the feed's sound deliveries and the others apart, and return each rule that a quarantined delivery breaks.

    ``accepted_box_scores`` and ``quarantined_box_scores`` keep the feed's
    columns and values; copies stay copies.
    """
    raw = feeds.game_logs(spark)
    shared_dir(spark)
    two_results = deliveries.two_result_sides(raw).checkpoint()
    judged = deliveries.with_broken_rules(raw, two_results)
    wh.write("accepted_box_scores", judged.where("size(broken_rules) = 0"), tag, columns=raw.columns)
    wh.write("quarantined_box_scores", judged.where("size(broken_rules) > 0"), tag, columns=raw.columns)
    quarantined = deliveries.with_broken_rules(wh.read("quarantined_box_scores", raw.schema), two_results)
    return quarantined.select(
        F.col("Game_ID").alias("game_id"), F.col("Player_ID").alias("player_id"), "seq", F.explode("broken_rules").alias("rule")
    ).distinct()


def incremental_rolling_refresh(
    wh: Warehouse, game_logs: DataFrame, touched_players: DataFrame, tag: str | None = None
):
    """Bring player_rolling_stats up to date after a merge touched some players.

    Only touched players' games are re-windowed; every other player's rows
    are carried over unchanged.  ``touched_players`` holds ``player_id``.
    """
    touched = touched_players.select("player_id").distinct()
    previous = wh.read("player_rolling_stats", schemas.PLAYER_ROLLING_STATS)
    kept = previous.join(touched, "player_id", "left_anti")
    recomputed = metrics.rolling_stats(game_logs.join(touched, "player_id", "left_semi"))
    return write_rolling(wh, kept.unionByName(recomputed), tag)


# --- dashboard ----------------------------------------------------------------------------------------


REPORTS = (
    "leaderboard_base",
    "top_scorers",
    "top_rebounders",
    "top_playmakers",
    "most_consistent",
    "player_list",
    "hot_cold_report",
    "team_stats",
)


def dashboard_snapshot(
    spark: SparkSession,
    wh: Warehouse,
    game_logs: DataFrame,
    raw_players: DataFrame,
    raw_teams: DataFrame,
    tag: str | None = None,
) -> DataFrame:
    """Compute and store every fixed dashboard report, one table each.

    The leaderboard base is written first and read back, so the four top-10
    lists scan that small table instead of re-aggregating the game logs.
    """
    rows = []
    base = reports.leaderboard_base(metrics.season_summary(game_logs), raw_players)
    rows.append(("leaderboard_base", wh.write("leaderboard_base", base, tag).rows))
    stored_base = wh.read("leaderboard_base")
    for name, build in (
        ("top_scorers", reports.top_scorers),
        ("top_rebounders", reports.top_rebounders),
        ("top_playmakers", reports.top_playmakers),
        ("most_consistent", reports.most_consistent),
    ):
        rows.append((name, wh.write(name, build(stored_base), tag).rows))
    rows.append(("player_list", wh.write("player_list", reports.player_list(game_logs, raw_players), tag).rows))
    hot_cold = reports.hot_cold_report(outliers.player_outliers(game_logs), raw_players)
    rows.append(("hot_cold_report", wh.write("hot_cold_report", hot_cold, tag).rows))
    rows.append(("team_stats", wh.write("team_stats", teams.team_stats(game_logs, raw_teams), tag).rows))
    return _counts(spark, rows, "report string, rows bigint")


# --- table declarations ---------------------------------------------------------------------------------


def create_tables(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Declare the six stored tables: create each absent one empty, keep the others."""
    out = []
    for table, schema in schemas.STORED_TABLES.items():
        current = wh.current(table)
        if current is None:
            wh.write_empty(table, schema, tag="created")
            out.append((table, True, 0))
        else:
            out.append((table, False, current.rows))
    return spark.createDataFrame(out, "table_name string, created boolean, rows bigint")


# --- the daily refresh ---------------------------------------------------------------------------------


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times).

    Two runs over the same landed files get the same digest, so a restarted
    run recognises the steps it already committed.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        entries = []
        if fs.exists(p):
            it = fs.listFiles(p, True)
            while it.hasNext():
                st = it.next()
                entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        digest.update(path.encode())
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:20]


DAILY_STEPS = (
    "validate",
    "teams",
    "players",
    "game_logs",
    "player_metrics",
    "player_outliers",
)


def daily_refresh(
    spark: SparkSession,
    feeds: FeedPaths,
    wh: Warehouse,
    run_tag: str | None = None,
    on_event: Callable[[str], None] | None = None,
) -> DataFrame:
    """The scheduled run: landed feeds to the six stored tables.

    Steps, each guarded by its checks: validate the feed; write teams and
    players; replace game_logs by the active players' merged deliveries with
    team ids filled; rebuild rolling stats and the season summary; label
    outliers.  Each table keeps its old rows until its new ones are complete.
    Returns each table's row count.

    Every step commits under ``run_tag`` (by default a fingerprint of the
    landed files).  Run again after a stop, the job skips the steps whose
    tables already carry that tag and redoes the rest; run again after
    success, it changes nothing.  ``on_event`` is called with 'start:<step>'
    and 'done:<step>' around each step, for progress reporting.
    """
    tag = run_tag or input_fingerprint(spark, [feeds.raw_teams, feeds.raw_players, feeds.raw_game_logs])
    notify = on_event or (lambda event: None)

    def done(table: str, step: str) -> bool:
        return wh.tag(table) == f"{tag}/{step}"

    def run(step: str, fn: Callable[[], object], skip: bool) -> None:
        if skip:
            return
        notify(f"start:{step}")
        fn()
        notify(f"done:{step}")

    loaded = done("game_logs", "game_logs")
    feed_rows: list[int] = []
    run("validate", lambda: feed_rows.append(conform.validate_feed(feeds.game_logs(spark))), loaded)
    run("teams", lambda: write_teams(wh, feeds.teams(spark), f"{tag}/teams"), done("teams", "teams"))
    run("players", lambda: write_players(wh, feeds.players(spark), f"{tag}/players"), done("players", "players"))
    run(
        "game_logs",
        lambda: load_game_logs(
            spark, feeds, wh,
            stored=spark.createDataFrame([], schemas.GAME_LOGS),
            tag=f"{tag}/game_logs",
            players=wh.read("players", schemas.PLAYERS),
            teams_df=wh.read("teams", schemas.TEAMS),
            validate=False,
            feed_rows=feed_rows[0],
            check_players=True,
        ),
        loaded,
    )

    run(
        "player_metrics",
        lambda: compute_metrics(spark, wh, tag=f"{tag}/player_metrics"),
        done("player_rolling_stats", "player_metrics") and done("player_season_summary", "player_metrics"),
    )
    run(
        "player_outliers",
        lambda: detect_outliers(spark, wh, tag=f"{tag}/player_outliers"),
        done("player_outliers", "player_outliers"),
    )
    return _counts(spark, [(t, wh.rows(t)) for t in schemas.STORED_TABLES])


# --- reference SQL ---------------------------------------------------------------------------------------


def over_game_logs(sql: str, game_logs_sql: str) -> str:
    """``sql`` evaluated with ``stored_game_logs`` replaced by the rows of ``game_logs_sql``."""
    return f"WITH stored_game_logs AS ({game_logs_sql}) SELECT * FROM ({sql})"


def _merge_sql(stored_sql: str, batch_sql: str) -> str:
    return f"""
WITH b AS ({merge.batch_aggregate_sql(batch_sql)})
SELECT
  {merge.merged_select_sql()}
FROM ({stored_sql}) s FULL OUTER JOIN b ON s.game_id = b.game_id AND s.player_id = b.player_id
"""


def _backfilled_sql(logs_sql: str, with_flag: bool = False) -> str:
    flag = ", m.team_id IS NULL AND t.fill IS NOT NULL AS filled" if with_flag else ""
    rest = ", ".join("m." + c for c in schemas.GAME_LOG_COLUMNS[3:])
    return f"""
SELECT m.game_id, m.player_id, coalesce(m.team_id, t.fill) AS team_id, {rest}{flag}
FROM ({logs_sql}) m
LEFT JOIN (SELECT abbreviation, min(id) AS fill FROM raw_teams GROUP BY abbreviation) t
  ON m.team_id IS NULL AND split_part(m.matchup, ' ', 1) = t.abbreviation
"""


_EMPTY_GAME_LOGS_SQL = "SELECT * FROM stored_game_logs WHERE false"

LOAD_GAME_LOGS_SQL = _backfilled_sql(_merge_sql("SELECT * FROM stored_game_logs", conform.ROSTER_GAME_LOGS_SQL))

STALE_STATS_SQL = deliveries.stale_stats_sql(LOAD_GAME_LOGS_SQL, conform.ROSTER_GAME_LOGS_SQL)

LOAD_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM ({conform.ROSTER_GAME_LOGS_SQL})) AS rows_loaded,
       count(*) FILTER (WHERE filled) AS rows_backfilled,
       count(*) AS rows_written
FROM ({_backfilled_sql(_merge_sql("SELECT * FROM stored_game_logs", conform.ROSTER_GAME_LOGS_SQL), True)})
"""

DAILY_GAME_LOGS_SQL = _backfilled_sql(_merge_sql(_EMPTY_GAME_LOGS_SQL, conform.ROSTER_GAME_LOGS_SQL))

DAILY_REFRESH_SQL = f"""
WITH g AS ({DAILY_GAME_LOGS_SQL})
SELECT 'teams' AS table_name, count(*) AS rows FROM raw_teams
UNION ALL SELECT 'players', count(*) FROM raw_players
UNION ALL SELECT 'game_logs', count(*) FROM g
UNION ALL SELECT 'player_rolling_stats', count(*) FROM g
UNION ALL SELECT 'player_season_summary', count(DISTINCT player_id) FROM g
UNION ALL SELECT 'player_outliers', count(*) FROM ({over_game_logs(outliers.PLAYER_OUTLIERS_SQL, DAILY_GAME_LOGS_SQL)})
"""

LOAD_REFERENCE_DATA_SQL = """
SELECT 'teams' AS table_name, count(*) AS rows FROM raw_teams
UNION ALL SELECT 'players', count(*) FROM raw_players
"""

COMPUTE_METRICS_SQL = """
SELECT 'player_rolling_stats' AS table_name, count(*) AS rows FROM stored_game_logs
UNION ALL SELECT 'player_season_summary', count(DISTINCT player_id) FROM stored_game_logs
"""

INCREMENTAL_METRICS_REFRESH_SQL = over_game_logs(metrics.ROLLING_STATS_SQL, LOAD_GAME_LOGS_SQL)

LABEL_CHANGES_AFTER_LOAD_SQL = f"""
SELECT coalesce(o.player_id, n.player_id) AS player_id, o.status AS old_status, n.status AS new_status,
  o.pts_zscore AS old_zscore, n.pts_zscore AS new_zscore
FROM ({outliers.PLAYER_OUTLIERS_SQL}) o
FULL OUTER JOIN ({over_game_logs(outliers.PLAYER_OUTLIERS_SQL, LOAD_GAME_LOGS_SQL)}) n ON o.player_id = n.player_id
WHERE o.status IS DISTINCT FROM n.status
"""

LOAD_SEASON_SQL = _backfilled_sql(
    _merge_sql("SELECT * FROM stored_game_logs", f"SELECT * FROM ({conform.ROSTER_GAME_LOGS_SQL}) WHERE season = '2024-25'")
)

DASHBOARD_SNAPSHOT_SQL = f"""
SELECT 'leaderboard_base' AS report, count(*) AS rows FROM ({reports.LEADERBOARD_BASE_SQL})
UNION ALL SELECT 'top_scorers', count(*) FROM ({reports.TOP_SCORERS_SQL})
UNION ALL SELECT 'top_rebounders', count(*) FROM ({reports.TOP_REBOUNDERS_SQL})
UNION ALL SELECT 'top_playmakers', count(*) FROM ({reports.TOP_PLAYMAKERS_SQL})
UNION ALL SELECT 'most_consistent', count(*) FROM ({reports.MOST_CONSISTENT_SQL})
UNION ALL SELECT 'player_list', count(*) FROM ({reports.PLAYER_LIST_SQL})
UNION ALL SELECT 'hot_cold_report', count(*) FROM ({reports.HOT_COLD_REPORT_SQL})
UNION ALL SELECT 'team_stats', count(*) FROM ({teams.TEAM_STATS_SQL})
"""

STREAM_PLAYER_OUTLIERS_SQL = over_game_logs(outliers.PLAYER_OUTLIERS_SQL, LOAD_GAME_LOGS_SQL)

STREAM_SEASON_SUMMARY_SQL = over_game_logs(metrics.SEASON_SUMMARY_SQL, LOAD_GAME_LOGS_SQL)

STREAM_TEAM_STATS_SQL = over_game_logs(teams.TEAM_STATS_SQL, LOAD_GAME_LOGS_SQL)
