"""Table-writing jobs return what DuckDB computes for the same inputs."""

from __future__ import annotations

import pytest

from courtline.operators import deliveries
from courtline.plans import jobs, runs
from tests.oracle import assert_same

CASES = {
    "load_reference_data": (runs.load_reference_data, jobs.LOAD_REFERENCE_DATA_SQL),
    "load_game_logs": (runs.load_game_logs, jobs.LOAD_GAME_LOGS_SQL),
    "load_audit": (runs.load_audit, jobs.LOAD_AUDIT_SQL),
    "compute_metrics": (runs.compute_metrics, jobs.COMPUTE_METRICS_SQL),
    "incremental_metrics_refresh": (runs.incremental_metrics_refresh, jobs.INCREMENTAL_METRICS_REFRESH_SQL),
    "dashboard_snapshot": (runs.dashboard_snapshot, jobs.DASHBOARD_SNAPSHOT_SQL),
    "stale_stats": (runs.stale_stats, jobs.STALE_STATS_SQL),
    "quarantine_box_scores": (runs.quarantine_box_scores, deliveries.QUARANTINE_SQL),
    "daily_refresh": (runs.daily_refresh, jobs.DAILY_REFRESH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small_dir, scratch, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir, warehouse=scratch), sql, small_dir)


def test_player_outliers_job_writes_the_labels(spark, small_dir, scratch):
    from courtline.operators import outliers

    assert_same(runs.player_outliers(spark, small_dir, warehouse=scratch), outliers.PLAYER_OUTLIERS_SQL, small_dir)
