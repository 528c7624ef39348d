"""Scalar column expressions: parsing, coercion, rounding, scoring."""

from courtline.functions.scalar import (
    COLD_THRESHOLD,
    GAME_DATE_PATTERN,
    HOT_THRESHOLD,
    classify_form,
    coerce_minutes,
    consistency,
    form_zscore,
    is_plain_decimal,
    matchup_sides,
    matchup_team,
    null_safe_differs,
    parse_game_date,
    round_half_even,
    round_ratio_half_up,
    season_bounds,
    season_of,
    try_parse_game_date,
    utc_date,
)

__all__ = [
    "COLD_THRESHOLD",
    "GAME_DATE_PATTERN",
    "HOT_THRESHOLD",
    "classify_form",
    "coerce_minutes",
    "consistency",
    "form_zscore",
    "is_plain_decimal",
    "matchup_sides",
    "matchup_team",
    "null_safe_differs",
    "parse_game_date",
    "round_half_even",
    "round_ratio_half_up",
    "season_bounds",
    "season_of",
    "try_parse_game_date",
    "utc_date",
]
