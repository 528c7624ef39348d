"""The hot and cold labels as every morning's run would have published them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import classify_form, form_zscore, parse_game_date, round_half_even, utc_date
from courtline.operators.conform import roster_semi_join
from courtline.operators.metrics import RollingKeyError
from courtline.operators.outliers import MIN_GAMES

RUN_HOUR = 9
FRAME = 5


def label_history(feed: DataFrame, players: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """One row for each daily run and player whose label differs from the run before: run_date, player_id, status, pts_zscore.

    A run starts at 09:00 UTC and sees what had landed before it.  A player's
    label can only change in a run that sees new deliveries of that player, so
    only those are replayed.  ``status`` is NULL once a player has too few
    scored games again, after a correction.

    Deliveries are first cut down to the latest one of each game and run.  What
    then goes to one task together is one player's games, at most one a day.
    """
    time_zone = feed.sparkSession.conf.get("spark.sql.session.timeZone")
    landed = feed.select(
        F.col("Player_ID").alias("player_id"),
        F.col("Game_ID").alias("game_id"),
        parse_game_date("GAME_DATE").alias("game_date"),
        F.col("PTS").alias("points"),
        "seq",
        # The first start after the landing falls on the date that this shifted time has.
        utc_date(F.col("fetched_at") + F.make_dt_interval(hours=F.lit(24 - RUN_HOUR)), time_zone).alias("run_date"),
    )
    seen = roster_semi_join(landed, players).groupBy("player_id", "game_id", "run_date").agg(
        F.max("seq").alias("seq"),
        F.max_by("points", "seq").cast("double").alias("points"),
        F.min("seq").alias("first_seq"),
        F.min_by("game_date", "seq").alias("game_date"),
    )
    states = seen.groupBy("player_id").applyInArrow(
        _states, "player_id long, run_date date, games int, pts_avg double, pts_std double, pts_roll5 double"
    )
    rounded = states.select(
        "player_id", "run_date", "games", round_half_even("pts_avg", 3).alias("pts_avg"), round_half_even("pts_std", 3).alias("pts_std"),
        round_half_even("pts_roll5", 2).alias("pts_roll5"),
    )
    z = form_zscore("pts_roll5", "pts_avg", "pts_std")
    labelled = F.col("games") >= min_games
    labels = rounded.select(
        "run_date", "player_id", F.when(labelled, classify_form(z)).alias("status"), F.when(labelled, round_half_even(z, 3)).alias("pts_zscore")
    )
    before = F.lag("status").over(Window.partitionBy("player_id").orderBy("run_date"))
    return labels.withColumn("_before", before).where(~F.col("status").eqNullSafe(F.col("_before"))).drop("_before")


def _states(seen: pa.Table) -> pa.Table:
    """One player's scored games, mean, deviation and recent mean of points in every run that sees new deliveries."""
    seen = seen.sort_by([("game_id", "ascending"), ("first_seq", "ascending")])
    game_ids, first, game = np.unique(seen["game_id"].to_numpy(), return_index=True, return_inverse=True)
    dates = seen["game_date"].to_numpy()[first]
    if len(np.unique(dates)) < len(dates):
        raise RollingKeyError(f"player_id={seen['player_id'][0]} has two games on one date")
    column = np.empty(len(game_ids), np.int64)
    column[np.argsort(dates)] = np.arange(len(dates))
    runs, run = np.unique(seen["run_date"].to_numpy(), return_inverse=True)

    # A row for each run, a column for each game in order of date; later deliveries overwrite earlier ones from their run on.
    points, known = np.zeros((len(runs), len(dates))), np.zeros((len(runs), len(dates)), bool)
    values = seen["points"].to_numpy()
    for k in np.argsort(seen["seq"].to_numpy()).tolist():
        at = slice(run[k], None), column[game[k]]
        points[at], known[at] = values[k], True
    scored = known & ~np.isnan(points)
    points = np.where(scored, points, 0)
    recent = scored & (known[:, ::-1].cumsum(axis=1)[:, ::-1] <= FRAME)

    n, total, squares = scored.sum(axis=1), points.sum(axis=1), (points**2).sum(axis=1)
    last, last_total = recent.sum(axis=1), np.where(recent, points, 0).sum(axis=1)
    mean = total / np.maximum(n, 1)
    deviation = np.sqrt((n * squares - total**2) / np.maximum(n * (n - 1), 1))
    return pa.table(
        [
            pa.repeat(seen["player_id"][0], len(runs)),
            pa.array(runs, pa.date32()),
            pa.array(n.astype(np.int32)),
            pa.array(mean, mask=n == 0),
            pa.array(deviation, mask=n < 2),
            pa.array(last_total / np.maximum(last, 1), mask=last == 0),
        ],
        ["player_id", "run_date", "games", "pts_avg", "pts_std", "pts_roll5"],
    )
