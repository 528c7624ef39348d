"""Players with similar averages: an exact nearest-neighbour search on tiles.

A player's three scaled averages are a point in space.  The space is cut into
tiles that hold about the same number of players each, however unevenly the
players lie.  A player first searches their own tile; the distance of the last
neighbour found there tells which other tiles can hold a closer one, mostly a
few next to it, and only those are searched too.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.joins import broadcast_if_small
from courtline.operators.reports import LEADERBOARD_BASE_SQL
from courtline.session import shared_dir

AVERAGES = ("pts_avg", "reb_avg", "ast_avg")
NEIGHBOURS = 5
# Players in a tile, roughly: each is compared with all others of the tile.
TILE_PLAYERS = 500
# Distances that a task computes at once.
BLOCK = 2_000_000

PLACE = ["m0", "m1", "m2"]
_FOUND = "player_id long, m0 long, m1 long, m2 long, t0 int, t1 int, t2 int, reach double, found array<struct<similar_id: long, distance: double>>"


def tiled(points: DataFrame, players: int, varying: list[int]) -> DataFrame:
    """``points`` with their tile (``t0``, ``t1``, ``t2``): cut by the first average, then each slab by the second, and so on.

    ``players`` is their number and ``varying`` names the averages that differ between players.
    """
    parts = max(1, round((players / TILE_PLAYERS) ** (1 / max(len(varying), 1))))
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    path: list[str] = []
    for i in range(len(PLACE)):
        tile = F.lit(0)
        if parts > 1 and i in varying:
            cuts = points.groupBy(*path).agg(F.percentile_approx(PLACE[i], shares).alias("cuts"))
            points = points.join(F.broadcast(cuts), path, "left") if path else points.crossJoin(F.broadcast(cuts))
            tile = F.coalesce(F.size(F.filter("cuts", lambda cut: cut < F.col(PLACE[i]))), F.lit(0))
        points = points.withColumn(f"t{i}", tile).drop("cuts")
        path.append(f"t{i}")
    return points


def _nearest(k: int, scales: list[float]) -> Callable[[pa.Table], pa.Table]:
    """For one tile: the ``k`` nearest of its players (``lives``) to everyone who ``asks``, with all that are as near as the last."""

    def search(tile: pa.Table) -> pa.Table:
        asking, living = tile.filter(tile["asks"]), tile.filter(tile["lives"])
        ids, others = asking["player_id"].to_numpy(), living["player_id"].to_numpy()
        reach, sizes, similar, distances = [], [np.zeros(1, np.int32)], [], []
        step = max(1, BLOCK // max(len(others), 1))
        for start in range(0, len(ids), step):
            block = slice(start, start + step)
            squares = 0.0
            for m, scale in zip(PLACE, scales):
                squares = squares + np.square((asking[m].to_numpy()[block, None] - living[m].to_numpy()[None, :]) * scale)
            apart = np.where(ids[block, None] == others[None, :], np.inf, np.sqrt(squares))
            last = np.partition(apart, k - 1, axis=1)[:, k - 1] if len(others) >= k else np.full(len(apart), np.inf)
            near = (apart <= last[:, None]) & np.isfinite(apart)
            reach.append(last)
            sizes.append(near.sum(axis=1, dtype=np.int32))
            similar.append(np.broadcast_to(others, apart.shape)[near])
            distances.append(apart[near])
        joined = [np.concatenate(parts) if parts else np.zeros(0, kind) for parts, kind in ((similar, np.int64), (distances, float), (reach, float))]
        found = pa.StructArray.from_arrays([pa.array(joined[0]), pa.array(joined[1])], ["similar_id", "distance"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes), dtype=np.int32)), found)
        kept = asking.select(["player_id", *PLACE, "t0", "t1", "t2"])
        return kept.append_column("reach", pa.array(joined[2])).append_column("found", lists)

    return search


def _visits(searched: DataFrame, points: DataFrame, scales: list[float]) -> DataFrame:
    """Players with every other tile that may hold someone as near as their ``reach``."""
    visits = searched.select("player_id", *PLACE, "reach", *[F.col(f"t{i}").alias(f"home{i}") for i in range(3)])
    path: list[str] = []
    for i in range(3):
        # Slabs first, then their parts: nobody is compared with all tiles.
        edges = [f(m).alias(f"{name}_{m}") for m in PLACE for f, name in ((F.min, "low"), (F.max, "high"))]
        boxes = F.broadcast(points.groupBy(*path, f"t{i}").agg(*edges))
        visits = visits.join(boxes, path) if path else visits.crossJoin(boxes)
        gaps = [F.greatest(F.col(f"low_{m}") - F.col(m), F.col(m) - F.col(f"high_{m}"), F.lit(0)) * s for m, s in zip(PLACE, scales)]
        away: Column = F.sqrt(sum(gap * gap for gap in gaps))
        # A little more than the reach, so that rounding hides no tile.
        visits = visits.where(away <= F.col("reach") * (1 + 1e-9)).drop(*[f"{name}_{m}" for m in PLACE for name in ("low", "high")])
        path.append(f"t{i}")
    return visits.where("t0 <> home0 OR t1 <> home1 OR t2 <> home2").select("player_id", *PLACE, *path)


def similar_players(base: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each row of ``leaderboard_base``, the ``k`` players whose averages are closest, nearest first.

    Averages are divided by their sample deviation over all players; one that
    is the same for all adds nothing.  Equal distances go to the lower id, and
    are found equal because differences are taken in whole thousandths, the
    precision of the averages.  Players without all three averages are left
    out.  Among players with equal averages only the ``k + 1`` lowest ids can be
    anyone's neighbours; the others of a larger group have the ``k`` lowest as theirs.
    """
    shared_dir(base.sparkSession)
    known = base.where(" AND ".join(f"{a} IS NOT NULL" for a in AVERAGES))
    whole = [F.rint(F.col(a) * 1000).cast("long").alias(m) for a, m in zip(AVERAGES, PLACE)]
    alike = Window.partitionBy(*PLACE).orderBy("player_id")
    everyone = known.select("player_id", "full_name", *AVERAGES, *whole).withColumn("place", F.row_number().over(alike)).checkpoint()
    spread = everyone.agg(F.count_if(F.col("place") <= k + 1).alias("n"), *[F.stddev_samp(a).alias(a) for a in AVERAGES]).first()
    scales = [1 / (1000 * spread[a]) if spread[a] else 0.0 for a in AVERAGES]

    others = everyone.where(F.col("place") <= k + 1)
    points = tiled(others.select("player_id", *PLACE), spread["n"], [i for i, scale in enumerate(scales) if scale]).checkpoint()
    tile, search = ["t0", "t1", "t2"], _nearest(k, scales)
    yes, no = F.lit(True), F.lit(False)
    at_home = points.withColumns({"asks": yes, "lives": yes}).groupBy(*tile).applyInArrow(search, _FOUND).checkpoint()
    visitors = _visits(at_home, points, scales).withColumns({"asks": yes, "lives": no})
    hosts = points.withColumns({"asks": no, "lives": yes})
    away = hosts.unionByName(visitors).groupBy(*tile).applyInArrow(search, _FOUND)

    pairs = at_home.unionByName(away).select("player_id", F.inline("found"))
    nearest = Window.partitionBy("player_id").orderBy("distance", "similar_id")
    ranked = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    names = broadcast_if_small(others.select(F.col("player_id").alias("similar_id"), F.col("full_name").alias("similar_name")))
    columns = ["player_id", "rank", "similar_id", "similar_name", "distance"]
    lowest = everyone.where(F.col("place") <= k).select(*PLACE, F.col("place").alias("rank"), F.col("player_id").alias("similar_id"), F.col("full_name").alias("similar_name"))
    crowded = everyone.where(F.col("place") > k + 1).select("player_id", *PLACE).join(lowest, PLACE).withColumn("distance", F.lit(0.0))
    return ranked.join(names, "similar_id").select(*columns).unionByName(crowded.select(*columns))


SIMILAR_PLAYERS_SQL = f"""
WITH b AS (SELECT * FROM ({LEADERBOARD_BASE_SQL}) WHERE pts_avg IS NOT NULL AND reb_avg IS NOT NULL AND ast_avg IS NOT NULL),
s AS (SELECT stddev_samp(pts_avg) AS p, stddev_samp(reb_avg) AS r, stddev_samp(ast_avg) AS a FROM b),
d AS (
  SELECT x.player_id, y.player_id AS similar_id, y.full_name AS similar_name,
    sqrt(coalesce((round((x.pts_avg - y.pts_avg) * 1000) / 1000 / nullif(p, 0)) ** 2, 0)
       + coalesce((round((x.reb_avg - y.reb_avg) * 1000) / 1000 / nullif(r, 0)) ** 2, 0)
       + coalesce((round((x.ast_avg - y.ast_avg) * 1000) / 1000 / nullif(a, 0)) ** 2, 0)) AS distance
  FROM b x JOIN b y ON x.player_id <> y.player_id, s
)
SELECT player_id, CAST(row_number() OVER (PARTITION BY player_id ORDER BY round(distance, 12), similar_id) AS INTEGER) AS rank,
  similar_id, similar_name, distance
FROM d QUALIFY rank <= 5
"""
