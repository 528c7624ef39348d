"""Hand-built scoring series pin the summary, rolling and outlier semantics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import metrics, outliers, reports

# player -> points in date order (None is a game without points)
SERIES = {
    1: [10] * 15 + [30] * 5,
    2: [30] * 15 + [10] * 5,
    3: [12] * 10,
    4: [0] * 10,
    5: [7],
    6: [1, 2, 3, 4, 5, 6, 7, 8, 9],
    7: [10, None, 20, None, None, None, None, None, 30],
    8: [1] + [0] * 15,
    9: [11, 6, 17, 14, 17, 6, 9, 16, 21, 22, 27, 25],
    10: [2] * 79 + [3],
    11: [10, 20] * 5 + [None] * 5,
    12: [15] * 40,
    13: [40] * 39,
    14: [None, None],
}

# player -> (games_played, pts_avg, pts_std, pts_consistency)
SUMMARY = {
    1: (20, 15.0, 8.885, 0.592),
    2: (20, 25.0, 8.885, 0.355),
    3: (10, 12.0, 0.0, 0.0),
    4: (10, 0.0, 0.0, None),
    5: (1, 7.0, None, None),
    6: (9, 5.0, 2.739, 0.548),
    7: (3, 20.0, 10.0, 0.5),
    8: (16, 0.062, 0.25, 4.0),
    9: (12, 15.917, 7.025, 0.441),
    10: (80, 2.013, 0.112, 0.056),
    11: (10, 15.0, 5.27, 0.351),
    12: (40, 15.0, 0.0, 0.0),
    13: (39, 40.0, 0.0, 0.0),
    14: (0, None, None, None),
}

# player -> (pts_recent5, pts_zscore, status); absent players have no label
OUTLIERS = {
    1: (30.0, 3.775, "hot"),
    2: (10.0, -3.775, "cold"),
    3: (12.0, None, "normal"),
    4: (0.0, None, "normal"),
    8: (0.0, -0.555, "normal"),
    9: (22.2, 2.0, "normal"),
    10: (2.2, 3.733, "hot"),
    11: (None, None, "normal"),
    12: (15.0, None, "normal"),
    13: (40.0, None, "normal"),
}


@pytest.fixture(scope="module")
def logs(spark):
    rows = []
    start = dt.date(2024, 10, 22)
    for player, points in SERIES.items():
        for n, p in enumerate(points):
            row = {c: None for c in schemas.GAME_LOG_COLUMNS}
            row.update(
                game_id=f"G{player:02d}{n:03d}",
                player_id=player,
                team_id=1,
                game_date=start + dt.timedelta(days=2 * n),
                points=p,
                rebounds=n % 3,
                assists=None,
                minutes=30.0,
            )
            rows.append(tuple(row[c] for c in schemas.GAME_LOG_COLUMNS))
    return spark.createDataFrame(rows, schemas.GAME_LOGS).repartition(3)


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame(
        [(p, f"Player {p:02d}", True) for p in SERIES], "id bigint, full_name string, is_active boolean"
    )


def test_season_summary(logs):
    got = {r["player_id"]: r for r in metrics.season_summary(logs).collect()}
    assert set(got) == set(SERIES)
    for player, (games, avg, std, cv) in SUMMARY.items():
        r = got[player]
        assert (r["games_played"], r["pts_avg"], r["pts_std"], r["pts_consistency"]) == (games, avg, std, cv), player


def test_rolling_frames_count_rows(logs):
    rows = metrics.rolling_stats(logs).where("player_id in (6, 7)").orderBy("player_id", "game_date").collect()
    six = [(r["pts_roll5"], r["pts_roll10"]) for r in rows if r["player_id"] == 6]
    seven = [(r["pts_roll5"], r["pts_roll10"]) for r in rows if r["player_id"] == 7]
    assert [a for a, _ in six] == [1, 1.5, 2, 2.5, 3, 4, 5, 6, 7]
    assert [b for _, b in six] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5]
    assert [a for a, _ in seven] == [10, 10, 15, 15, 15, 20, 20, None, 30]
    assert [b for _, b in seven] == [10, 10, 15, 15, 15, 15, 15, 15, 20]


def test_outlier_labels(logs):
    got = {r["player_id"]: r for r in outliers.player_outliers(logs).collect()}
    assert set(got) == set(OUTLIERS)
    for player, (recent, z, status) in OUTLIERS.items():
        r = got[player]
        assert (r["pts_recent5"], r["pts_zscore"], r["status"]) == (recent, z, status), player


def test_both_outlier_forms_agree(logs):
    fused = sorted(outliers.player_outliers(logs).collect())
    from_tables = sorted(
        outliers.player_outliers_from_tables(metrics.season_summary(logs), metrics.rolling_stats(logs))
        .select(*schemas.OUTLIER_COLUMNS)
        .collect()
    )
    assert fused == from_tables


def test_status_counts(logs):
    (row,) = outliers.status_counts(outliers.player_outliers(logs)).collect()
    assert (row["scored"], row["hot"], row["cold"]) == (10, 2, 1)


def test_reports(logs, names):
    base = reports.leaderboard_base(metrics.season_summary(logs), names)
    assert [r["player_id"] for r in reports.top_scorers(base).orderBy("rank").collect()] == [12, 10]
    assert [r["player_id"] for r in reports.most_consistent(base).orderBy("rank").collect()] == [12]
    hot_cold = reports.hot_cold_report(outliers.player_outliers(logs), names).collect()
    assert [r["player_id"] for r in hot_cold] == [1, 10, 2]


def test_leaderboards_agree_with_single_boards(logs, names):
    base = reports.leaderboard_base(metrics.season_summary(logs), names)
    combined = {(r["board"], r["rank"]): (r["player_id"], r["value"]) for r in reports.leaderboards(base).collect()}
    for board, build, measure in (
        ("top_scorers", reports.top_scorers, "pts_avg"),
        ("top_rebounders", reports.top_rebounders, "reb_avg"),
        ("top_playmakers", reports.top_playmakers, "ast_avg"),
        ("most_consistent", reports.most_consistent, "pts_consistency"),
    ):
        for r in build(base).collect():
            assert combined[(board, r["rank"])] == (r["player_id"], r[measure])


def test_player_trend_filters_before_the_window(logs):
    trend = reports.player_trend(logs, 6).collect()
    assert [r["points"] for r in trend] == list(range(1, 10))
    default = reports.player_trend(logs).collect()
    assert len(default) == len(SERIES[1])


def test_repeated_date_fails_rolling(spark, logs):
    twin = logs.where("player_id = 5").withColumn("game_id", F.lit("X"))
    with pytest.raises(Exception, match="rolling key violated"):
        metrics.rolling_stats(logs.unionByName(twin)).collect()


def test_form_history_ends_where_the_labels_are(logs):
    history = outliers.player_form_history(logs)
    last = {}
    for r in history.collect():
        if r["player_id"] not in last or r["game_date"] > last[r["player_id"]]["game_date"]:
            last[r["player_id"]] = r
    labels = {r["player_id"]: r for r in outliers.player_outliers(logs).collect()}
    for player, r in last.items():
        if player in labels:
            want = labels[player]
            got = (r["games_played"], r["pts_avg"], r["pts_recent5"], r["pts_zscore"], r["status"])
            assert got == (want["games_played"], want["pts_avg"], want["pts_recent5"], want["pts_zscore"], want["status"])
        else:
            assert r["status"] == "unscored"


def test_form_streaks_are_maximal_runs(spark):
    # A made-up player: 12 steady games, then 3 big games, a normal one, 2 big ones.
    points = [10, 12] * 6 + [40, 40, 40, 11, 40, 40]
    rows = []
    for n, p in enumerate(points):
        row = {c: None for c in schemas.GAME_LOG_COLUMNS}
        row.update(game_id=f"S{n:03d}", player_id=99, game_date=dt.date(2024, 10, 22) + dt.timedelta(days=n), points=p)
        rows.append(tuple(row[c] for c in schemas.GAME_LOG_COLUMNS))
    logs = spark.createDataFrame(rows, schemas.GAME_LOGS)
    history = {r["game_date"]: r["status"] for r in outliers.player_form_history(logs).collect()}
    streaks = outliers.form_streaks(outliers.player_form_history(logs)).orderBy("start_date").collect()
    labels = [history[d] for d in sorted(history)]
    runs, current = [], None
    for d, label in zip(sorted(history), labels):
        if label in ("hot", "cold") and current and current[0] == label and current[2] == d - dt.timedelta(days=1):
            current[2] = d
            current[3] += 1
        else:
            if current:
                runs.append(tuple(current))
            current = [label, d, d, 1] if label in ("hot", "cold") else None
    if current:
        runs.append(tuple(current))
    assert [(r["status"], r["start_date"], r["end_date"], r["games"]) for r in streaks] == runs
    assert runs, "the made-up series should produce at least one streak"


def test_team_stints_restart_frames(spark):
    teams = [None, 1, 1, None, 2, 2, 1]
    points = [5, 10, 20, 30, 40, 50, 60]
    rows = []
    for n, (t, p) in enumerate(zip(teams, points)):
        row = {c: None for c in schemas.GAME_LOG_COLUMNS}
        row.update(game_id=f"T{n:03d}", player_id=77, team_id=t, points=p,
                   game_date=dt.date(2024, 11, 1) + dt.timedelta(days=n))
        rows.append(tuple(row[c] for c in schemas.GAME_LOG_COLUMNS))
    got = metrics.rolling_stats_by_team_stint(spark.createDataFrame(rows, schemas.GAME_LOGS)).orderBy("game_date").collect()
    assert [(r["team_id"], r["stint"]) for r in got] == [(None, 0), (1, 1), (1, 1), (1, 1), (2, 2), (2, 2), (1, 3)]
    assert [r["pts_roll5"] for r in got] == [5.0, 10.0, 15.0, 20.0, 40.0, 45.0, 60.0]
