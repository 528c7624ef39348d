"""Teams' results: which games count, the season table with ratings, and what a player's absence costs a team.

The logs hold players' rows, not games.  A team won a game when more of its
rows say 'W' than 'L'.  A game counts when exactly two teams have rows in it,
of which one won and the other lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import season_of
from courtline.operators.joins import broadcast_if_small
from courtline.operators.teams import team_names

# Ratings are solved for until no team's equation is off by more than this.
TOLERANCE = 1e-10


def team_rows(game_logs: DataFrame, teams: DataFrame) -> DataFrame:
    """The dated rows of listed teams, with season and team name."""
    rows = game_logs.where(F.col("game_date").isNotNull()).join(broadcast_if_small(team_names(teams)), "team_id")
    return rows.select(season_of("game_date").alias("season"), "game_id", "team", "player_id", "game_date", "win_loss")


def counted_games(rows: DataFrame) -> DataFrame:
    """One row per counted game and team: season, game, team, opponent, whether it won, and the team's date of the game."""
    margin = F.sum(F.when(F.col("win_loss") == "W", 1).when(F.col("win_loss") == "L", -1).otherwise(0))
    sides = rows.groupBy("season", "game_id", "team").agg(F.signum(margin).alias("result"), F.min("game_date").alias("game_date"))
    side = F.struct("team", "result", "game_date")
    games = sides.groupBy("season", "game_id").agg(F.count(F.lit(1)).alias("n"), F.min(side).alias("a"), F.max(side).alias("b"))
    games = games.where((F.col("n") == 2) & (F.col("a.result") * F.col("b.result") == -1))

    def view(own: str, other: str) -> Column:
        return F.struct(
            F.col(f"{own}.team").alias("team"),
            F.col(f"{other}.team").alias("opponent"),
            (F.col(f"{own}.result") > 0).alias("won"),
            F.col(f"{own}.game_date").alias("game_date"),
        )

    return games.select("season", "game_id", F.explode(F.array(view("a", "b"), view("b", "a"))).alias("side")).select(
        "season", "game_id", "side.*"
    )


def season_standings(game_logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Per season and team: wins, losses and a rating that takes the opponents' strength into account.

    The ratings of a season are the solution of

        (2 + wins + losses) * rating = 1 + (wins - losses) / 2 + sum of the opponents' ratings

    with one summand for each counted game; they average 0.5.
    """
    games = counted_games(team_rows(game_logs, teams))
    pairs = games.groupBy("season", "team", "opponent").agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses")
    )
    return pairs.groupBy("season").applyInArrow(_rated, "season string, team string, wins int, losses int, rating double")


def _rated(pairs: pa.Table) -> pa.Table:
    """One season's teams with their ratings, from its pairs of teams that met.

    However many games and players a season has, this is one row for each pair
    of teams.  The equations are solved by conjugate gradients, which needs no
    more memory than the pairs themselves.
    """
    names, team = np.unique(pairs.column("team").to_numpy(), return_inverse=True)
    opponent = np.searchsorted(names, pairs.column("opponent").to_numpy())
    won, lost = (pairs.column(c).to_numpy() for c in ("wins", "losses"))
    wins, losses = (np.bincount(team, n, len(names)) for n in (won, lost))
    # With all ratings at 0.5, the equations are off by half of wins minus losses.
    rating, error = np.full(len(names), 0.5), (wins - losses) / 2
    step, size = error, error @ error
    for _ in range(2 * len(names) + 10):
        if np.abs(error).max() <= TOLERANCE:
            break
        image = (2 + wins + losses) * step - np.bincount(team, (won + lost) * step[opponent], len(names))
        length = size / (step @ image)
        rating, error = rating + length * step, error - length * image
        before, size = size, error @ error
        step = error + size / before * step
    season = pa.repeat(pairs.column("season")[0], len(names))
    return pa.table([season, pa.array(names), pa.array(wins.astype(np.int32)), pa.array(losses.astype(np.int32)), pa.array(rating)],
                    ["season", "team", "wins", "losses", "rating"])


def absence_impact(game_logs: DataFrame, teams: DataFrame) -> DataFrame:
    """Per season, player and team: the team's record with the player and in the games the player missed.

    Only the team's counted games from the player's first to last one for it
    are looked at, so games before a player came or after they left are no
    absences.  The team's games are summed up by date once; a span's games are
    the difference of two of these running totals, found by equal dates.
    """
    rows = team_rows(game_logs, teams)
    games = counted_games(rows)
    won = F.col("won").cast("long")
    by_date = games.groupBy("season", "team", "game_date").agg(F.count(F.lit(1)).alias("n"), F.sum(won).alias("w"))
    so_far = Window.partitionBy("season", "team").orderBy("game_date").rowsBetween(Window.unboundedPreceding, 0)
    totals = by_date.select("season", "team", "game_date", "n", "w", F.sum("n").over(so_far).alias("n_to"), F.sum("w").over(so_far).alias("w_to"))
    played = rows.select("season", "game_id", "team", "player_id").distinct().join(games, ["season", "game_id", "team"])
    spans = played.groupBy("season", "player_id", "team").agg(
        F.count(F.lit(1)).alias("games_with"), F.sum(won).alias("wins_with"), F.min("game_date").alias("first"), F.max("game_date").alias("last")
    )
    before = totals.select("season", "team", F.col("game_date").alias("first"), (F.col("n_to") - F.col("n")).alias("n0"), (F.col("w_to") - F.col("w")).alias("w0"))
    through = totals.select("season", "team", F.col("game_date").alias("last"), F.col("n_to").alias("n1"), F.col("w_to").alias("w1"))
    spans = spans.join(before, ["season", "team", "first"]).join(through, ["season", "team", "last"])
    return spans.select(
        "season", "player_id", "team",
        F.col("games_with").cast("int"),
        F.col("wins_with").cast("int"),
        (F.col("n1") - F.col("n0") - F.col("games_with")).cast("int").alias("games_without"),
        (F.col("w1") - F.col("w0") - F.col("wins_with")).cast("int").alias("wins_without"),
    )


_SEASON_SQL = (
    "CAST(year(game_date) - CAST(month(game_date) < 7 AS INTEGER) AS VARCHAR) || '-' || "
    "lpad(CAST((year(game_date) - CAST(month(game_date) < 7 AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0')"
)

COUNTED_GAMES_SQL = f"""
WITH r AS (
  SELECT {_SEASON_SQL} AS season, game_id, full_name AS team, game_date, win_loss
  FROM stored_game_logs JOIN raw_teams ON team_id = id WHERE game_date IS NOT NULL
),
s AS (
  SELECT season, game_id, team, min(game_date) AS game_date,
         sign(count(*) FILTER (win_loss = 'W') - count(*) FILTER (win_loss = 'L')) AS result
  FROM r GROUP BY ALL
)
SELECT a.season, a.game_id, a.team, b.team AS opponent, a.result > 0 AS won, a.game_date
FROM s a JOIN s b ON a.season = b.season AND a.game_id = b.game_id AND a.team <> b.team AND a.result * b.result = -1
WHERE (SELECT count(*) FROM s c WHERE c.season = a.season AND c.game_id = a.game_id) = 2
"""

ABSENCE_IMPACT_SQL = f"""
WITH g AS ({COUNTED_GAMES_SQL}),
p AS (
  SELECT DISTINCT g.season, l.player_id, g.team, g.game_id, g.game_date
  FROM stored_game_logs l JOIN raw_teams t ON l.team_id = t.id
  JOIN g ON g.game_id = l.game_id AND g.team = t.full_name AND g.season = {_SEASON_SQL.replace("game_date", "l.game_date")}
),
s AS (SELECT season, player_id, team, min(game_date) AS first, max(game_date) AS last FROM p GROUP BY ALL)
SELECT s.season, s.player_id, s.team,
  CAST(count(p.game_id) AS INTEGER) AS games_with,
  CAST(count(*) FILTER (p.game_id IS NOT NULL AND won) AS INTEGER) AS wins_with,
  CAST(count(*) FILTER (p.game_id IS NULL) AS INTEGER) AS games_without,
  CAST(count(*) FILTER (p.game_id IS NULL AND won) AS INTEGER) AS wins_without
FROM s JOIN g ON g.season = s.season AND g.team = s.team AND g.game_date BETWEEN s.first AND s.last
LEFT JOIN p ON p.season = s.season AND p.player_id = s.player_id AND p.team = s.team AND p.game_id = g.game_id
GROUP BY ALL
"""
