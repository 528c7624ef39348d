"""Join helpers: size-checked broadcast of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is shipped to every task instead of
# shuffling the fact table.  Team and player lists are far below it; past it,
# the join falls back to a shuffle join that AQE can still re-plan.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check counts the rows in parallel, one number from each partition, so
    it costs one small job over the dimension, never the fact table.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
