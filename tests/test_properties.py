"""Randomised checks of the merge against a plain Python merge, and table declaration."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from courtline import schemas
from courtline.operators import merge
from courtline.plans import jobs
from courtline.sources import Warehouse


def _row(key, seq, values):
    row = {c: None for c in schemas.CONFORMED_COLUMNS}
    game, player = key
    row.update(game_id=f"G{game}", player_id=player, game_date=dt.date(2024, 11, 1), seq=seq)
    row.update(values)
    return row


def brute_force_merge(stored: dict, batch: list[dict]) -> dict:
    """Apply deliveries one at a time in seq order, as a row-at-a-time upsert would."""
    out = {k: dict(v) for k, v in stored.items()}
    for r in sorted(batch, key=lambda r: r["seq"]):
        key = (r["game_id"], r["player_id"])
        if key in out:
            for c in schemas.CORRECTABLE:
                out[key][c] = r[c]
        else:
            out[key] = {c: r[c] for c in schemas.GAME_LOG_COLUMNS}
    return out


deliveries = st.lists(
    st.tuples(
        st.integers(0, 5),  # game
        st.integers(1, 3),  # player
        st.one_of(st.none(), st.integers(0, 40)),  # points
        st.one_of(st.none(), st.integers(0, 5)),  # steals
        st.integers(-10, 10),  # plus_minus
    ),
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored_rows=deliveries, batch_rows=deliveries, seed=st.integers(0, 10_000))
def test_merge_matches_a_row_at_a_time_upsert(spark, stored_rows, batch_rows, seed):
    rng = random.Random(seed)
    stored = {}
    for game, player, points, steals, pm in stored_rows:
        key = (f"G{game}", player)
        stored[key] = {c: v for c, v in _row((game, player), 0, dict(points=points, steals=steals, plus_minus=pm)).items()
                       if c in schemas.GAME_LOG_COLUMNS}
    batch = []
    seqs = rng.sample(range(1, 1000), len(batch_rows))
    for (game, player, points, steals, pm), seq in zip(batch_rows, seqs):
        batch.append(_row((game, player), seq, dict(points=points, steals=steals, plus_minus=pm, team_id=seq)))
    # Exact copies of some deliveries arrive too.
    batch += [dict(r) for r in batch if r["seq"] % 4 == 0]
    rng.shuffle(batch)

    stored_df = spark.createDataFrame([tuple(r[c] for c in schemas.GAME_LOG_COLUMNS) for r in stored.values()], schemas.GAME_LOGS)
    from pyspark.sql.types import StructType

    batch_schema = StructType(list(schemas.GAME_LOGS.fields) + [schemas.RAW_GAME_LOGS["season"], schemas.RAW_GAME_LOGS["seq"]])
    batch_df = spark.createDataFrame([tuple(r[c] for c in schemas.CONFORMED_COLUMNS) for r in batch], batch_schema)

    want = brute_force_merge(stored, batch)
    for broadcast_rows in (merge.BROADCAST_BATCH_ROWS, None):
        got = {
            (r["game_id"], r["player_id"]): r.asDict()
            for r in merge.upsert_game_logs(stored_df, batch_df.repartition(3), broadcast_rows).collect()
        }
        assert got == want


def test_create_tables_keeps_existing_and_creates_absent(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write("players", spark.createDataFrame([(1, "Ann Lee", True)], schemas.PLAYERS))  # a made-up player
    got = {r["table_name"]: (r["created"], r["rows"]) for r in jobs.create_tables(spark, wh).collect()}
    assert got["players"] == (False, 1)
    assert all(got[t] == (True, 0) for t in schemas.STORED_TABLES if t != "players")
    again = {r["table_name"]: (r["created"], r["rows"]) for r in jobs.create_tables(spark, wh).collect()}
    assert again == {t: (False, 1 if t == "players" else 0) for t in schemas.STORED_TABLES}
    assert [f.name for f in wh.read("game_logs").schema] == schemas.GAME_LOG_COLUMNS


def test_row_counts_kept_and_partitioning_does_not_matter(spark, small_dir):
    from courtline.operators import conform, metrics, outliers
    from courtline.sources import FeedPaths

    feeds = FeedPaths(small_dir)
    stored = feeds.stored(spark)
    conformed = conform.conform_game_logs(feeds.game_logs(spark))
    assert metrics.rolling_stats(stored).count() == stored.count()
    assert merge.backfill_team_ids(conformed, feeds.teams(spark)).count() == conformed.count()
    one = sorted(outliers.player_outliers(stored.repartition(1)).collect())
    many = sorted(outliers.player_outliers(stored.repartition(7, "game_id")).collect())
    assert one == many
    merged_one = sorted(merge.upsert_game_logs(stored.coalesce(1), conformed.repartition(1)).collect())
    merged_many = sorted(merge.upsert_game_logs(stored.repartition(5), conformed.repartition(9, "seq")).collect())
    assert merged_one == merged_many
