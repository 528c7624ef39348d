"""Team and player dimensions projected from the landed lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def teams_dimension(raw_teams: DataFrame) -> DataFrame:
    """One row per listed team: ``id`` becomes ``team_id``; extra columns drop."""
    return raw_teams.select(
        F.col("id").alias("team_id"),
        "abbreviation",
        "nickname",
        "city",
        "full_name",
    )


def players_dimension(raw_players: DataFrame) -> DataFrame:
    """One row per listed player: ``id`` becomes ``player_id``; names unchanged."""
    return raw_players.select(F.col("id").alias("player_id"), "full_name", "is_active")


def active_players(players: DataFrame) -> DataFrame:
    """Ids of players on a current roster (``is_active`` true; NULL is not active)."""
    if "player_id" not in players.columns:
        players = players_dimension(players)
    return players.where(F.col("is_active")).select("player_id")


TEAMS_DIMENSION_SQL = """
SELECT id AS team_id, abbreviation, nickname, city, full_name FROM raw_teams
"""

PLAYERS_DIMENSION_SQL = """
SELECT id AS player_id, full_name, is_active FROM raw_players
"""

ACTIVE_PLAYERS_SQL = """
SELECT id AS player_id FROM raw_players WHERE is_active
"""

__all__ = [
    "ACTIVE_PLAYERS_SQL",
    "PLAYERS_DIMENSION_SQL",
    "TEAMS_DIMENSION_SQL",
    "active_players",
    "players_dimension",
    "teams_dimension",
]
