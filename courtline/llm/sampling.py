"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1_000_000


def about(rows: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """All rows, or about ``max_rows`` of them where there are more, chosen by the hash of ``key``.

    The choice depends on the key alone, so it is the same in every run and
    partitioning, and rows never pass through one task.
    """
    n = rows.count()
    if n <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(_PARTS)) < int(_PARTS * max_rows / n))


def about_each(rows: DataFrame, key: Column, group: str, max_rows: int) -> DataFrame:
    """For each value of ``group`` all rows, or about ``max_rows`` of them where there are more, chosen like those of ``about``."""
    large = rows.groupBy(group).agg(F.count("*").alias("group_rows")).where(F.col("group_rows") > max_rows)
    chosen = F.pmod(F.xxhash64(key), F.lit(_PARTS)) < _PARTS * max_rows / F.col("group_rows")
    return rows.join(F.broadcast(large), group, "left").where(F.coalesce(chosen, F.lit(True))).select(rows.columns)


def fold(key: Column, folds: int, held_out: int) -> Column:
    """Whether CRC-32 of the key's text falls on the held-out remainder; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == held_out, F.lit(False))
