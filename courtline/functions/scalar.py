"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed dates look like 'OCT 22, 2024', 'Oct 22, 2024' or 'OCT 2, 2024'.
# Month names parse case-insensitively and a single 'd' takes one or two digits.
GAME_DATE_PATTERN = "MMM d, yyyy"

# A plain decimal number such as 34, 33.5 or .5; anything else is not minutes.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

HOT_THRESHOLD = 2.0
COLD_THRESHOLD = -2.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_game_date(c: str | Column) -> Column:
    """Feed date text to a date, NULL when it does not parse or is impossible."""
    return F.try_to_date(_col(c), GAME_DATE_PATTERN)


def parse_game_date(c: str | Column) -> Column:
    """Feed date text to a date; a non-null text that does not parse fails the job."""
    text = _col(c)
    # The parse runs once; the error branch is reached only when it fails.
    failure = F.when(text.isNotNull(), F.raise_error(F.concat(F.lit("unparseable GAME_DATE: "), text)))
    return F.coalesce(try_parse_game_date(text), failure.cast("date"))


def is_plain_decimal(c: str | Column) -> Column:
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL)


def coerce_minutes(c: str | Column) -> Column:
    """Minutes text to a double; '34:12', '', 'NaN' and NULL become NULL."""
    text = _col(c)
    return F.when(is_plain_decimal(text), F.trim(text).cast("double"))


def matchup_team(c: str | Column) -> Column:
    """First space-delimited token of a matchup ('AAA' of 'AAA @ BBB')."""
    return F.split_part(_col(c), F.lit(" "), F.lit(1))


def matchup_sides(c: str | Column) -> Column:
    """``team`` and ``opponent`` of a matchup like 'AAA vs. BBB' or 'AAA @ BBB'; NULL for any other text."""
    parts = F.split(_col(c), " ")
    team, opponent = F.get(parts, F.lit(0)), F.get(parts, F.lit(2))
    named = (F.size(parts) == 3) & F.get(parts, F.lit(1)).isin("vs.", "@") & (team != "") & (opponent != "")
    return F.when(named, F.struct(team.alias("team"), opponent.alias("opponent")))


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale, round half to even, scale back; -0.0 comes out as 0.0.

    This is the rounding of a double that a columnar analytics library does,
    which differs from both ``round`` and ``bround`` on binary fractions.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_ratio_half_up(total: str | Column, n: str | Column, places: int = 1) -> Column:
    """Exact ratio total/n of two integers rounded half away from zero.

    Integer arithmetic avoids rounding twice through a decimal or double
    intermediate: 1/4 gives 0.3, not 0.2.  NULL when n is 0 or NULL.
    """
    t = _col(total).cast("long")
    m = _col(n).cast("long")
    scale = 10**places
    num = F.abs(t) * F.lit(2 * scale) + m
    den = m * F.lit(2)
    # Exact integer quotient: num minus its remainder divides evenly.
    q = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(m > 0, F.signum(t) * q.cast("double") / F.lit(float(scale)) + F.lit(0.0))


def consistency(std: str | Column, mean: str | Column) -> Column:
    """Coefficient of variation std/mean, only when the mean is above zero."""
    return F.when(_col(mean) > 0, _col(std) / _col(mean))


def form_zscore(recent: str | Column, mean: str | Column, std: str | Column, frame: int = 5) -> Column:
    """Recent form against the baseline in standard errors of a ``frame``-game mean.

    NULL when the recent mean is NULL or the deviation is 0 or NULL.
    """
    se = _col(std) / F.lit(math.sqrt(frame))
    return F.when(_col(std) != 0, (_col(recent) - _col(mean)) / se)


def classify_form(z: str | Column, hot: float = HOT_THRESHOLD, cold: float = COLD_THRESHOLD) -> Column:
    """'hot' at z >= hot, 'cold' at z <= cold, otherwise (NULL included) 'normal'."""
    zc = _col(z)
    return F.when(zc >= hot, "hot").when(zc <= cold, "cold").otherwise("normal")


def season_of(game_date: str | Column) -> Column:
    """Season label 'YYYY-YY' of a date: seasons start in July."""
    d = _col(game_date)
    start = F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1)
    return F.concat(
        start.cast("string"), F.lit("-"), F.lpad(((start + 1) % 100).cast("string"), 2, "0")
    )


def season_bounds(season: str) -> tuple[str, str]:
    """First and last date of a 'YYYY-YY' season, for a filter the scan can push down."""
    start = int(season[:4])
    return f"{start}-07-01", f"{start + 1}-06-30"


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    """True when two values differ, NULL equal to NULL and unequal to any value."""
    return ~_col(a).eqNullSafe(_col(b))


def utc_date(ts: str | Column, session_time_zone: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    ``to_date`` on a timestamp uses the session zone; shifting the instant by
    that zone first makes the session-zone date equal the UTC date.
    """
    return F.to_date(F.to_utc_timestamp(_col(ts), session_time_zone))
