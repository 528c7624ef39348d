"""Hand-built cases for conforming, the partial upsert and the team id backfill."""

from __future__ import annotations

import datetime as dt

import pytest

from courtline import schemas
from courtline.operators import conform, merge

RAW_COLUMNS = [f.name for f in schemas.RAW_GAME_LOGS.fields]


def raw_row(**values):
    row = {c: None for c in RAW_COLUMNS}
    row.update(
        SEASON_ID="22024", Player_ID=7, Game_ID="0022400001", Team_ID=1, GAME_DATE="OCT 22, 2024",
        MATCHUP="AAA vs. BBB", WL="W", MIN="34", PTS=10, REB=5, AST=3, season="2024-25", seq=1,
        fetched_at=dt.datetime(2024, 10, 23, 9, 0),
    )
    row.update(values)
    return tuple(row[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_GAME_LOGS)


def test_dates_parse_in_any_case_with_or_without_padding(spark):
    rows = [raw_row(GAME_DATE=d, seq=i) for i, d in enumerate(["OCT 22, 2024", "Apr 03, 2025", "APR 3, 2025"])]
    got = [r["game_date"] for r in conform.conform_game_logs(raw_frame(spark, rows)).orderBy("seq").collect()]
    assert got == [dt.date(2024, 10, 22), dt.date(2025, 4, 3), dt.date(2025, 4, 3)]


@pytest.mark.parametrize("bad", ["2024-10-22", "FEB 30, 2025"])
def test_bad_dates_fail_the_job(spark, bad):
    with pytest.raises(Exception, match="unparseable GAME_DATE"):
        conform.conform_game_logs(raw_frame(spark, [raw_row(GAME_DATE=bad)])).collect()


def test_minutes_coercion(spark):
    texts = ["34", "34.5", "34:12", "", "NaN", "12d", None]
    rows = [raw_row(MIN=m, seq=i) for i, m in enumerate(texts)]
    got = [r["minutes"] for r in conform.conform_game_logs(raw_frame(spark, rows)).orderBy("seq").collect()]
    assert got == [34.0, 34.5, None, None, None, None, None]


def test_missing_team_column_becomes_null_and_missing_points_fails(spark):
    raw = raw_frame(spark, [raw_row()])
    out = conform.conform_game_logs(raw.drop("Team_ID")).collect()
    assert out[0]["team_id"] is None
    with pytest.raises(conform.MissingColumnError):
        conform.conform_game_logs(raw.drop("PTS"))


def test_validation_gate_counts_rules(spark):
    rows = [raw_row(seq=1), raw_row(seq=2, WL="WW"), raw_row(seq=3, MIN="34:12"), raw_row(seq=4, GAME_DATE="bad")]
    report = {r["rule"]: (r["failed_rows"], r["passed"]) for r in conform.validate_raw_game_logs(raw_frame(spark, rows)).collect()}
    assert report == {
        "missing_column": (0, True),
        "bad_date": (1, False),
        "null_key": (0, True),
        "too_long": (1, False),
        "bad_minutes": (1, True),
    }
    with pytest.raises(conform.ValidationError):
        conform.enforce_validation(conform.validate_raw_game_logs(raw_frame(spark, rows)))


# --- partial upsert ------------------------------------------------------------------


def log_row(game_id, team_id, points, steals, plus_minus, seq=None):
    row = {c: None for c in schemas.CONFORMED_COLUMNS}
    row.update(
        game_id=game_id, player_id=1, team_id=team_id, game_date=dt.date(2024, 11, 1), matchup="AAA @ BBB",
        points=points, steals=steals, plus_minus=plus_minus, seq=seq,
    )
    return row


def stored_frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in schemas.GAME_LOG_COLUMNS) for r in rows], schemas.GAME_LOGS)


def batch_frame(spark, rows):
    fields = list(schemas.GAME_LOGS.fields) + [
        schemas.RAW_GAME_LOGS["season"],
        schemas.RAW_GAME_LOGS["seq"],
    ]
    from pyspark.sql.types import StructType

    return spark.createDataFrame([tuple(r[c] for c in schemas.CONFORMED_COLUMNS) for r in rows], StructType(fields))


@pytest.fixture
def upsert_case(spark):
    stored = stored_frame(
        spark,
        [log_row("G1", 1, 10, 2, 3), log_row("G2", 1, 20, 1, 5), log_row("G4", 1, 9, 0, 1)],
    )
    # Batch rows are listed out of seq order on purpose.
    batch = batch_frame(
        spark,
        [
            log_row("G3", 2, 7, 4, 0, seq=4),
            log_row("G1", 2, 12, 9, None, seq=1),
            log_row("G2", 1, 20, 1, 5, seq=2),
            log_row("G3", None, 5, 1, -2, seq=3),
            log_row("G3", None, 5, 1, -2, seq=3),
        ],
    ).repartition(3)
    return stored, batch


EXPECTED_UPSERT = {
    "G1": (1, 12, 2, None),
    "G2": (1, 20, 1, 5),
    "G3": (None, 7, 1, 0),
    "G4": (1, 9, 0, 1),
}


def _tuples(df):
    return {r["game_id"]: (r["team_id"], r["points"], r["steals"], r["plus_minus"]) for r in df.collect()}


@pytest.mark.parametrize("broadcast_rows", [merge.BROADCAST_BATCH_ROWS, None])
def test_partial_upsert(upsert_case, broadcast_rows):
    stored, batch = upsert_case
    merged = merge.upsert_game_logs(stored, batch, broadcast_rows)
    assert _tuples(merged) == EXPECTED_UPSERT
    replayed = merge.upsert_game_logs(merged, batch, broadcast_rows)
    assert _tuples(replayed) == EXPECTED_UPSERT


@pytest.mark.parametrize("broadcast_rows", [merge.BROADCAST_BATCH_ROWS, None])
def test_upsert_changes(upsert_case, broadcast_rows):
    stored, batch = upsert_case
    got = {r["game_id"]: r["change"] for r in merge.upsert_changes(stored, batch, broadcast_rows).collect()}
    assert got == {"G1": "updated", "G2": "unchanged", "G3": "inserted"}


def test_batches_merged_one_by_one_equal_one_merge(spark, upsert_case):
    stored, batch = upsert_case
    late_first = batch.where("seq >= 2")
    early_late = batch.where("seq < 2")
    step = merge.merge_deliveries(stored, late_first)
    step = step.select(*schemas.GAME_LOG_COLUMNS, *merge.STATE_COLUMNS)
    final = merge.merge_deliveries(step, early_late).select(*schemas.GAME_LOG_COLUMNS)
    assert _tuples(final) == EXPECTED_UPSERT


def test_corrected_deliveries(spark, upsert_case):
    _, batch = upsert_case
    got = {r["game_id"]: r for r in merge.corrected_deliveries(batch).collect()}
    assert set(got) == {"G3"}
    r = got["G3"]
    assert (r["deliveries"], r["first_seq"], r["last_seq"], r["first_points"], r["last_points"]) == (2, 3, 4, 5, 7)


# --- backfill ----------------------------------------------------------------------------


def test_backfill(spark):
    teams = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "BBB")], "id bigint, abbreviation string")
    rows = [
        ("a", None, "AAA vs. BBB"),
        ("b", None, "BBB @ AAA"),
        ("c", 2, "AAA @ BBB"),
        ("d", None, "XXX @ AAA"),
        ("e", None, None),
    ]
    logs = spark.createDataFrame(rows, "game_id string, team_id bigint, matchup string")
    once = merge.backfill_team_ids(logs, teams)
    got = sorted((r["game_id"], r["team_id"]) for r in once.collect())
    assert got == [("a", 1), ("b", 2), ("c", 2), ("d", None), ("e", None)]
    twice = merge.backfill_team_ids(once, teams)
    assert sorted(twice.collect()) == sorted(once.collect())
    unresolved = merge.unresolved_team_rows(once.withColumn("player_id", once.team_id).withColumn("seq", once.team_id))
    assert sorted((r["game_id"], r["token"]) for r in unresolved.collect()) == [("d", "XXX"), ("e", None)]


def test_batches_with_and_without_team_column_read_as_one_union(spark, scratch):
    import os

    from courtline.sources import read_raw_game_logs

    raw = raw_frame(spark, [raw_row(seq=1, Team_ID=5), raw_row(seq=2, Game_ID="0022400002", Team_ID=6)])
    folder = os.path.join(scratch, "landed")
    raw.where("seq = 1").drop("Team_ID").write.parquet(os.path.join(folder, "a"))
    raw.where("seq = 2").write.parquet(os.path.join(folder, "b"))
    got = conform.conform_game_logs(read_raw_game_logs(spark, os.path.join(folder, "*")))
    assert sorted((r["seq"], r["team_id"]) for r in got.collect()) == [(1, None), (2, 6)]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_feed_landed_as_text_formats_conforms_like_parquet(spark, scratch, fmt):
    import os

    from courtline.sources import read_raw_game_logs

    rows = [raw_row(seq=1), raw_row(seq=2, MIN="34:12", GAME_DATE="Apr 3, 2025", Team_ID=None), raw_row(seq=3, PTS=None)]
    raw = raw_frame(spark, rows)
    folder = os.path.join(scratch, fmt)
    writer = raw.write.option("header", "true") if fmt == "csv" else raw.write
    writer.format(fmt).save(folder)
    got = {r["seq"]: r.asDict() for r in conform.conform_game_logs(read_raw_game_logs(spark, folder, fmt)).collect()}
    want = {r["seq"]: r.asDict() for r in conform.conform_game_logs(raw).collect()}
    assert got == want
