"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import shared_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id`` and ``component``.

    Two steps take turns until every component is a star around its smallest
    id: an id hands its larger neighbours to its smallest neighbour, and an
    id's smaller neighbours are linked to the smallest of them.  Each link is
    held once and none is added, so the table only shrinks.  Links are
    checkpointed after each step: a lost executor costs one step.  Links with a
    null end are ignored; ids without a link do not appear.
    """
    shared_dir(links.sparkSession)
    whole = links.where(F.col(left) != F.col(right))
    links = whole.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high")).distinct().checkpoint()
    while True:
        handed = _settled(_hand_on(links))
        links = _settled(_gather(handed))
        if handed.where("moved").isEmpty() and links.where("moved").isEmpty():
            break
    members = links.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return members.union(links.select("low", "low").distinct())


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("smallest"))


def _hand_on(links: DataFrame) -> DataFrame:
    """Links of each id's larger neighbours to the smallest neighbour of that id, or to itself if it is smaller."""
    smallest = _smallest(links).withColumnRenamed("high", "low")
    return links.join(smallest, "low", "left").select(
        F.coalesce("smallest", "low").alias("low"), "high", F.col("smallest").isNotNull().alias("moved")
    )


def _gather(links: DataFrame) -> DataFrame:
    """One link from each id to its smallest neighbour, and one from there to each other smaller neighbour."""
    smallest = _smallest(links)
    others = links.join(smallest, "high").where("low != smallest")
    return smallest.select(F.col("smallest").alias("low"), "high", F.lit(False).alias("moved")).union(
        others.select("smallest", "low", F.lit(True))
    )


def _settled(links: DataFrame) -> DataFrame:
    return links.groupBy("low", "high").agg(F.max("moved").alias("moved")).checkpoint()
