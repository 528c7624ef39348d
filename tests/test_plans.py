"""Physical plan shapes: shuffles, pushdown, top-k limits and no Python in the path."""

from __future__ import annotations

import re

import pytest

from courtline.plans import catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan(df)))


def test_rolling_stats_shuffles_once(spark, small_dir):
    assert exchanges(catalog.rolling_stats(spark, small_dir)) == 1


def test_outliers_window_and_aggregate_share_one_shuffle(spark, small_dir):
    assert exchanges(catalog.player_outliers(spark, small_dir)) == 1


def test_player_filter_reaches_the_scan(spark, small_dir):
    from courtline.operators import reports
    from courtline.sources import FeedPaths

    p = plan(reports.player_trend(FeedPaths(small_dir).stored(spark), 3000004799))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(player_id,3000004799\)", p)


def test_season_filter_reaches_the_scan(spark, small_dir):
    p = plan(catalog.player_outliers_by_season(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(game_date,2024-07-01\)", p)


def test_column_pruning_on_the_fact_scan(spark, small_dir):
    p = plan(catalog.team_stats(spark, small_dir))
    scan = re.search(r"ReadSchema: (struct<[^>]*>)", p).group(1)
    assert scan == "struct<player_id:bigint,team_id:bigint,points:int>"


def test_top_k_limits_before_the_final_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(catalog.top_scorers(spark, small_dir))
    assert "WindowGroupLimit" in plan(catalog.leaderboards(spark, small_dir))


def test_small_batch_merge_does_not_shuffle_the_stored_table(spark, small_dir):
    p = plan(catalog.upsert_game_logs(spark, small_dir))
    assert "BroadcastHashJoin" in p
    assert "Exchange hashpartitioning" not in p


@pytest.mark.parametrize(
    "name",
    [
        "conform_game_logs", "roster_semi_join", "upsert_changes", "backfill_team_ids", "rolling_stats",
        "season_summary", "player_outliers", "leaderboards", "team_stats", "check_primary_key",
    ],
)
def test_no_python_evaluation(spark, small_dir, name):
    p = plan(getattr(catalog, name)(spark, small_dir))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas)", p)


def test_dimension_broadcast_only_within_its_bound(spark):
    from courtline.operators.joins import broadcast_if_small

    facts = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(50).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = plan(facts.join(broadcast_if_small(dim, max_rows=100), "k"))
        large = plan(facts.join(broadcast_if_small(dim, max_rows=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large
