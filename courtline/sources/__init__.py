"""Landed-feed readers and the versioned table store."""

from courtline.sources.landed import (
    FeedPaths,
    read_landed,
    read_raw_game_logs,
    read_raw_players,
    read_raw_teams,
    read_stored_game_logs,
)
from courtline.sources.warehouse import Commit, Warehouse

__all__ = [
    "Commit",
    "FeedPaths",
    "Warehouse",
    "read_landed",
    "read_raw_game_logs",
    "read_raw_players",
    "read_raw_teams",
    "read_stored_game_logs",
]
