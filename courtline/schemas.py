"""Declared schemas of the landed feeds and of the six stored tables.

Landed files are always read with these schemas (never inferred), and every
job ends with a ``select`` in stored column order, so writes bind by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- landed raw feeds -------------------------------------------------------

RAW_TEAMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("year_founded", T.IntegerType()),
    ]
)

RAW_PLAYERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

_INT_STATS = [
    "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB",
    "AST", "STL", "BLK", "TOV", "PF", "PTS", "PLUS_MINUS",
]

RAW_GAME_LOGS = T.StructType(
    [
        T.StructField("SEASON_ID", T.StringType()),
        T.StructField("Player_ID", T.LongType()),
        T.StructField("Game_ID", T.StringType()),
        T.StructField("Team_ID", T.LongType()),
        T.StructField("GAME_DATE", T.StringType()),
        T.StructField("MATCHUP", T.StringType()),
        T.StructField("WL", T.StringType()),
        T.StructField("MIN", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in _INT_STATS]
    + [
        T.StructField("FG_PCT", T.DoubleType()),
        T.StructField("FG3_PCT", T.DoubleType()),
        T.StructField("FT_PCT", T.DoubleType()),
        T.StructField("VIDEO_AVAILABLE", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Feed column -> stored column. Team_ID is the only optional one.
GAME_LOG_COLUMN_MAP = {
    "Game_ID": "game_id",
    "Player_ID": "player_id",
    "Team_ID": "team_id",
    "GAME_DATE": "game_date",
    "MATCHUP": "matchup",
    "WL": "win_loss",
    "MIN": "minutes",
    "PTS": "points",
    "REB": "rebounds",
    "AST": "assists",
    "STL": "steals",
    "BLK": "blocks",
    "TOV": "turnovers",
    "FGM": "field_goals_made",
    "FGA": "field_goals_att",
    "FG3M": "three_pointers_made",
    "FG3A": "three_pointers_att",
    "FTM": "free_throws_made",
    "FTA": "free_throws_att",
    "PLUS_MINUS": "plus_minus",
}
OPTIONAL_FEED_COLUMNS = ("Team_ID",)
REQUIRED_FEED_COLUMNS = tuple(c for c in GAME_LOG_COLUMN_MAP if c not in OPTIONAL_FEED_COLUMNS)

# --- stored tables -------------------------------------------------------------

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.LongType(), False),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("full_name", T.StringType()),
    ]
)

PLAYERS = T.StructType(
    [
        T.StructField("player_id", T.LongType(), False),
        T.StructField("full_name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

_INT_COLUMNS = [
    "points", "rebounds", "assists", "steals", "blocks", "turnovers",
    "field_goals_made", "field_goals_att", "three_pointers_made",
    "three_pointers_att", "free_throws_made", "free_throws_att", "plus_minus",
]

GAME_LOGS = T.StructType(
    [
        T.StructField("game_id", T.StringType(), False),
        T.StructField("player_id", T.LongType(), False),
        T.StructField("team_id", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("matchup", T.StringType()),
        T.StructField("win_loss", T.StringType()),
        T.StructField("minutes", T.DoubleType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in _INT_COLUMNS]
)
GAME_LOG_COLUMNS = [f.name for f in GAME_LOGS.fields]
GAME_LOG_KEY = ("game_id", "player_id")

# The five stats a later delivery may correct; the other 13 non-key columns
# keep their first value.
CORRECTABLE = ("minutes", "points", "rebounds", "assists", "plus_minus")
KEPT = tuple(c for c in GAME_LOG_COLUMNS if c not in GAME_LOG_KEY and c not in CORRECTABLE)

# Conformed rows carry the landed partition value and the arrival number.
CONFORMED_COLUMNS = GAME_LOG_COLUMNS + ["season", "seq"]

PLAYER_ROLLING_STATS = T.StructType(
    [
        T.StructField("player_id", T.LongType(), False),
        T.StructField("game_date", T.DateType(), False),
        T.StructField("points", T.IntegerType()),
        T.StructField("rebounds", T.IntegerType()),
        T.StructField("assists", T.IntegerType()),
    ]
    + [
        T.StructField(f"{s}_roll{n}", T.DoubleType())
        for n in (5, 10)
        for s in ("pts", "reb", "ast")
    ]
)
ROLLING_COLUMNS = [f.name for f in PLAYER_ROLLING_STATS.fields]

PLAYER_SEASON_SUMMARY = T.StructType(
    [
        T.StructField("player_id", T.LongType(), False),
        T.StructField("games_played", T.IntegerType()),
        T.StructField("pts_avg", T.DoubleType()),
        T.StructField("reb_avg", T.DoubleType()),
        T.StructField("ast_avg", T.DoubleType()),
        T.StructField("pts_std", T.DoubleType()),
        T.StructField("pts_consistency", T.DoubleType()),
        T.StructField("min_avg", T.DoubleType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in PLAYER_SEASON_SUMMARY.fields]

PLAYER_OUTLIERS = T.StructType(
    [
        T.StructField("player_id", T.LongType(), False),
        T.StructField("games_played", T.IntegerType()),
        T.StructField("pts_avg", T.DoubleType()),
        T.StructField("pts_recent5", T.DoubleType()),
        T.StructField("pts_zscore", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)
OUTLIER_COLUMNS = [f.name for f in PLAYER_OUTLIERS.fields]

# The six stored tables, in the order a daily run writes them.
STORED_TABLES = {
    "teams": TEAMS,
    "players": PLAYERS,
    "game_logs": GAME_LOGS,
    "player_rolling_stats": PLAYER_ROLLING_STATS,
    "player_season_summary": PLAYER_SEASON_SUMMARY,
    "player_outliers": PLAYER_OUTLIERS,
}

# Declared VARCHAR limits of the stored tables, in characters.
TEAM_LIMITS = {"abbreviation": 5, "nickname": 50, "city": 50, "full_name": 100}
PLAYER_LIMITS = {"full_name": 100}
GAME_LOG_FEED_LIMITS = {"Game_ID": 20, "MATCHUP": 20, "WL": 1}
STATUS_LIMIT = 10
