"""Teams at both ends of the floor: the four factors, and defences adjusted for the players they faced."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions import matchup_sides, season_of
from courtline.operators.shooting import FREE_THROW_WEIGHT

FACTOR_COUNTS = ("FGM", "FGA", "FG3M", "FTM", "FTA", "OREB", "DREB", "TOV")


def team_four_factors(feed: DataFrame) -> DataFrame:
    """Per season and team: shooting, turnovers, offensive rebounds and free throws, own and the opponents'.

    The latest delivery of each player's game counts if all its counts are
    there and its matchup names both teams.  Shares are ratios of sums, NULL
    where the divisor is 0.
    """
    latest = feed.groupBy("Game_ID", "Player_ID").agg(F.max_by(F.struct("season", "MATCHUP", *FACTOR_COUNTS), "seq").alias("row"))
    rows = latest.select("row.*").dropna(subset=list(FACTOR_COUNTS))
    rows = rows.select("season", matchup_sides("MATCHUP").alias("sides"), *FACTOR_COUNTS).where("sides IS NOT NULL")
    pairs = rows.groupBy("season", "sides").agg(*[F.sum(c).alias(c) for c in FACTOR_COUNTS])

    def seen_by(team: str, own: bool) -> Column:
        return F.struct(F.col(f"sides.{team}").alias("team"), F.lit(own).alias("own"))

    both = pairs.select("season", F.explode(F.array(seen_by("team", True), seen_by("opponent", False))).alias("side"), *FACTOR_COUNTS)
    sums = both.groupBy("season", "side.team").agg(
        F.bool_or("side.own").alias("played"),
        *[F.coalesce(F.sum(F.when(F.col("side.own"), F.col(c))), F.lit(0)).alias(f"own_{c}") for c in FACTOR_COUNTS],
        *[F.coalesce(F.sum(F.when(~F.col("side.own"), F.col(c))), F.lit(0)).alias(f"opp_{c}") for c in FACTOR_COUNTS],
    )
    return sums.where("played").select("season", "team", *_factors("own", "opp", ""), *_factors("opp", "own", "opp_"))


def _factors(side: str, other: str, prefix: str) -> list[Column]:
    def count(name: str) -> Column:
        return F.col(f"{side}_{name}")

    possessions = count("FGA") + FREE_THROW_WEIGHT * count("FTA") + count("TOV")
    shares = {
        "efg_pct": (count("FGM") + 0.5 * count("FG3M"), count("FGA")),
        "tov_pct": (count("TOV"), possessions),
        "oreb_pct": (count("OREB"), count("OREB") + F.col(f"{other}_DREB")),
        "ft_rate": (count("FTM"), count("FGA")),
    }
    return [F.when(divisor != 0, part / divisor).alias(prefix + name) for name, (part, divisor) in shares.items()]


TEAM_FOUR_FACTORS_SQL = r"""
WITH l AS (
  SELECT *, split_part(MATCHUP, ' ', 1) AS team, split_part(MATCHUP, ' ', 3) AS opponent
  FROM (SELECT * FROM raw_game_logs QUALIFY row_number() OVER (PARTITION BY Game_ID, Player_ID ORDER BY seq DESC) = 1)
  WHERE FGM + FGA + FG3M + FTM + FTA + OREB + DREB + TOV IS NOT NULL AND regexp_full_match(MATCHUP, '[^ ]+ (vs\.|@) [^ ]+')
),
o AS (
  SELECT season, team, sum(FGM) AS fgm, sum(FGA) AS fga, sum(FG3M) AS fg3m, sum(FTM) AS ftm, sum(FTA) AS fta,
    sum(OREB) AS oreb, sum(DREB) AS dreb, sum(TOV) AS tov
  FROM l GROUP BY ALL
),
a AS (
  SELECT season, opponent AS team, sum(FGM) AS fgm, sum(FGA) AS fga, sum(FG3M) AS fg3m, sum(FTM) AS ftm, sum(FTA) AS fta,
    sum(OREB) AS oreb, sum(DREB) AS dreb, sum(TOV) AS tov
  FROM l GROUP BY ALL
)
SELECT season, team,
  (o.fgm + 0.5::DOUBLE * o.fg3m) / nullif(o.fga, 0) AS efg_pct,
  o.tov / nullif(o.fga + 0.44::DOUBLE * o.fta + o.tov, 0) AS tov_pct,
  o.oreb::DOUBLE / nullif(o.oreb + coalesce(a.dreb, 0), 0) AS oreb_pct,
  o.ftm::DOUBLE / nullif(o.fga, 0) AS ft_rate,
  (a.fgm + 0.5::DOUBLE * a.fg3m) / nullif(a.fga, 0) AS opp_efg_pct,
  a.tov / nullif(a.fga + 0.44::DOUBLE * a.fta + a.tov, 0) AS opp_tov_pct,
  coalesce(a.oreb, 0)::DOUBLE / nullif(coalesce(a.oreb, 0) + o.dreb, 0) AS opp_oreb_pct,
  a.ftm::DOUBLE / nullif(a.fga, 0) AS opp_ft_rate
FROM o LEFT JOIN a USING (season, team)
"""


def defence_ratings(game_logs: DataFrame) -> DataFrame:
    """Per season and defending team: points that players scored against it, plain and adjusted for who they were.

    Every player has a level and every defence an effect; together they come
    as close as possible to all points of the season, in squares, with the
    effects' own squares added.  Without the levels, which follow from the
    effects, one equation for each defence is left.  Its coefficients are sums
    over players, made by Spark from one row per player and defence; only the
    table of defence pairs, as large as the league squared, goes to one task.
    """
    rows = game_logs.where("game_date IS NOT NULL AND points IS NOT NULL").select(
        season_of("game_date").alias("season"), "player_id", matchup_sides("matchup")["opponent"].alias("team"), "points"
    )
    met = rows.where("team IS NOT NULL").groupBy("season", "player_id", "team").agg(
        F.count("*").alias("games"), F.sum("points").alias("points")
    )
    players = met.groupBy("season", "player_id").agg(
        F.collect_list(F.struct("team", "games", "points")).alias("met"), F.sum("games").alias("n"), F.sum("points").alias("total")
    )
    own = players.select("season", "n", "total", "met", F.inline("met"))
    pairs = own.select("season", "team", "games", "points", "n", "total", F.explode("met").alias("other")).groupBy(
        "season", "team", F.col("other.team").alias("other")
    )
    same = F.col("team") == F.col("other.team")
    sums = pairs.agg(
        F.sum(F.col("games") * F.col("other.games") / F.col("n")).alias("shared"),
        F.sum(F.when(same, F.col("games"))).alias("games"),
        F.sum(F.when(same, F.col("points"))).alias("points"),
        F.sum(F.when(same, F.col("points") - F.col("games") * F.col("total") / F.col("n"))).alias("surplus"),
    )
    return sums.groupBy("season").applyInArrow(
        _adjusted, "season string, team string, player_games long, pts_allowed double, adj_pts_allowed double"
    )


def _adjusted(pairs: pa.Table) -> pa.Table:
    """One season's defences, from its pairs of defences that faced the same players."""
    teams, row = np.unique(pairs["team"].to_numpy(), return_inverse=True)
    column = np.searchsorted(teams, pairs["other"].to_numpy())
    own = row == column
    games, points, surplus = (np.zeros(len(teams)) for _ in range(3))
    for name, sums in (("games", games), ("points", points), ("surplus", surplus)):
        sums[row[own]] = pairs[name].to_numpy()[own]
    equations = np.diag(games + 1)
    equations[row, column] -= pairs["shared"].to_numpy()
    adjusted = points.sum() / games.sum() + np.linalg.solve(equations, surplus)
    season = pa.repeat(pairs["season"][0], len(teams))
    return pa.table(
        [season, pa.array(teams), pa.array(games.astype(np.int64)), pa.array(points / games), pa.array(adjusted)],
        ["season", "team", "player_games", "pts_allowed", "adj_pts_allowed"],
    )
