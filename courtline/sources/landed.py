"""Readers for the landed raw feeds: team list, player list and game logs.

Every reader applies a declared schema, so no job infers types from data.
Only columns that some landed file carries are requested.  Files are read as
the union of their columns: a batch that arrived without ``Team_ID`` reads
NULL there while other batches keep theirs, a feed in which no file has the
column gets it as NULL from the conform step, and a feed lacking a required
column fails there.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas

# Formats whose column names can be learnt without scanning the data
# (Parquet and ORC footers, a CSV header line).
_CHEAP_HEADER_FORMATS = {"parquet", "orc", "csv"}


def _present_columns(spark: SparkSession, path: str, fmt: str, options: dict) -> set[str] | None:
    """Columns carried by at least one landed file (footers are merged, rows are not read)."""
    if fmt not in _CHEAP_HEADER_FORMATS:
        return None
    reader = spark.read.format(fmt).options(**options)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    else:
        reader = reader.option("mergeSchema", "true")
    return set(reader.load(path).columns)


def read_landed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read landed files at ``path`` with the declared ``schema``.

    Columns of the schema that the files do not carry are left out rather than
    filled with NULL, so that callers can tell a missing column from a null one.
    """
    if fmt == "csv":
        return _read_csv(spark, path, schema, options)
    present = _present_columns(spark, path, fmt, options)
    fields = [f for f in schema.fields if present is None or f.name in present]
    return spark.read.schema(T.StructType(fields)).format(fmt).options(**options).load(path)


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, options: dict) -> DataFrame:
    """CSV files bound by their header's names; a file whose header differs from the first one's fails the read."""
    reader = spark.read.options(**{"header": "true", **options})
    declared = {f.name: f for f in schema.fields}
    names = reader.option("inferSchema", "false").csv(path).columns
    fields = [declared.get(name, T.StructField(name, T.StringType())) for name in names]
    rows = reader.schema(T.StructType(fields)).option("enforceSchema", "false").csv(path)
    return rows.select([name for name in declared if name in names])


def files_missing_columns(feed: DataFrame, columns: Iterable[str] = schemas.REQUIRED_FEED_COLUMNS) -> list[tuple[str, str]]:
    """Landed files, with the columns of ``columns`` that they lack.

    Files are read as the union of their columns, so a column that one file
    lacks reads NULL there.  Files without any value in a column are found by
    one aggregation, and only their footers are then looked at.  In formats
    without a footer, a column that has no value in the whole feed is missing.
    """
    columns = [c for c in columns if c in feed.columns]
    counts = feed.groupBy(F.input_file_name().alias("file")).agg(*[F.count(c).alias(c) for c in columns])
    rows = counts.where(F.least(*[F.col(c) for c in columns], F.lit(1)) == 0).collect()
    missing = []
    for c in columns:
        # Spark names files as in a URL.
        suspects = sorted(unquote(row["file"]) for row in rows if row[c] == 0 and row["file"].endswith(".parquet"))
        missing += [(file, c) for file in _without_column(feed.sparkSession, suspects, c)]
    if rows and not any(row["file"].endswith(".parquet") for row in rows):
        values = feed.agg(*[F.count(c).alias(c) for c in columns]).first()
        missing += [("all files", c) for c in columns if values[c] == 0]
    return missing


def _without_column(spark: SparkSession, files: list[str], column: str) -> list[str]:
    """Those of ``files`` whose footers lack ``column``.

    Spark merges the footers of many files in parallel tasks; only a group in
    which some file has the column is halved and looked at again.
    """
    if not files or column not in spark.read.option("mergeSchema", "true").parquet(*files).columns:
        return files
    if len(files) == 1:
        return []
    half = len(files) // 2
    return _without_column(spark, files[:half], column) + _without_column(spark, files[half:], column)


def read_raw_teams(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    return read_landed(spark, path, schemas.RAW_TEAMS, fmt, **options)


def read_raw_players(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    return read_landed(spark, path, schemas.RAW_PLAYERS, fmt, **options)


def read_raw_game_logs(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The landed game-log feed; a ``season=...`` folder layout becomes the season column."""
    return read_landed(spark, path, schemas.RAW_GAME_LOGS, fmt, **options)


def read_stored_game_logs(spark: SparkSession, path: str) -> DataFrame:
    """A typed game_logs table left by an earlier load (Parquet)."""
    return spark.read.schema(schemas.GAME_LOGS).parquet(path)


class FeedPaths:
    """Where the three landed feeds and the previous game_logs live.

    ``root`` holds ``raw_teams``, ``raw_players``, ``raw_game_logs`` and
    ``stored_game_logs`` as Parquet (a file or a folder each).
    """

    def __init__(self, root: str, fmt: str = "parquet"):
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        """Each feed's DataFrame is built once per instance, so its files are
        listed and its footers merged once however often a job reads it."""
        if name not in self._frames:
            self._frames[name] = build()
        return self._frames[name]

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    @property
    def raw_teams(self) -> str:
        return self._path("raw_teams")

    @property
    def raw_players(self) -> str:
        return self._path("raw_players")

    @property
    def raw_game_logs(self) -> str:
        return self._path("raw_game_logs")

    @property
    def stored_game_logs(self) -> str:
        return self._path("stored_game_logs")

    def teams(self, spark: SparkSession) -> DataFrame:
        return self._once("teams", lambda: read_raw_teams(spark, self.raw_teams, self.fmt))

    def players(self, spark: SparkSession) -> DataFrame:
        return self._once("players", lambda: read_raw_players(spark, self.raw_players, self.fmt))

    def game_logs(self, spark: SparkSession) -> DataFrame:
        return self._once("game_logs", lambda: read_raw_game_logs(spark, self.raw_game_logs, self.fmt))

    def stored(self, spark: SparkSession) -> DataFrame:
        return self._once("stored", lambda: read_stored_game_logs(spark, self.stored_game_logs))
