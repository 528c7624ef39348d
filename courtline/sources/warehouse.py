"""Stored tables with all-or-nothing replacement.

Plain Parquet has no transactions, and overwriting a path that the same plan
reads destroys the data.  So each write of a table goes to a fresh version
folder, and only after Spark has finished writing it does a small commit file
name that folder as the table's current contents.  Creating a file is atomic
on HDFS, object stores and local disks alike, so a reader sees either the
previous version or the complete new one, never a partial write, and a job
stopped part way leaves every table as it was.

Each commit also records a ``tag`` chosen by the writer (a run id, a stream
batch id) and the number of rows written, which lets a restarted job skip
steps that already completed and report counts without rescanning.

A table may be partitioned by a column the writer derives (a game month).
Its commit then lists one folder per partition value, and a write may replace
only some partitions: the new commit points at the freshly written folders for
those and at the previous folders for the rest.  A job that touches a few
months of a large table therefore writes a few months, and the switch to the
new contents is still a single atomic commit.

Old versions are kept; nothing here deletes data.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"


class IntegrityError(RuntimeError):
    """A check found violations; the guarded table was not written."""


@dataclass(frozen=True)
class Commit:
    number: int
    location: str
    tag: str | None
    rows: int
    parts: dict | None = None
    part_rows: dict | None = None


class Warehouse:
    """A folder of versioned Parquet tables, shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)

    # -- metadata ---------------------------------------------------------------

    def _commit_dir(self, table: str):
        return self._Path(f"{self.root}/{table}/{_COMMITS}")

    def _commit_numbers(self, table: str) -> list[int]:
        d = self._commit_dir(table)
        if not self._fs.exists(d):
            return []
        numbers = []
        for status in self._fs.listStatus(d):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                numbers.append(int(name[:-5]))
        return sorted(numbers)

    def _read_commit(self, table: str, number: int) -> Commit | None:
        """A commit, or None if its writer stopped while creating the file; a storage error is raised."""
        path = self._Path(f"{self.root}/{table}/{_COMMITS}/{number:010d}.json")
        stream = self._fs.open(path)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        try:
            doc = json.loads(text or "")
        except json.JSONDecodeError:
            return None
        return Commit(number, doc["location"], doc.get("tag"), int(doc["rows"]), doc.get("parts"), doc.get("part_rows"))

    def current(self, table: str) -> Commit | None:
        """The latest complete commit of ``table``, or None if it has none."""
        for number in reversed(self._commit_numbers(table)):
            commit = self._read_commit(table, number)
            if commit is not None:
                return commit
        return None

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def tag(self, table: str) -> str | None:
        commit = self.current(table)
        return commit.tag if commit else None

    def rows(self, table: str) -> int:
        commit = self.current(table)
        return commit.rows if commit else 0

    # -- data -------------------------------------------------------------------

    def partitions(self, table: str) -> list[str]:
        """Partition values of a partitioned table's current version (empty otherwise)."""
        commit = self.current(table)
        return sorted(commit.parts) if commit and commit.parts else []

    def read(
        self, table: str, schema: T.StructType | None = None, partitions: list[str] | None = None
    ) -> DataFrame:
        """The current contents of ``table``; empty with ``schema`` if never written.

        On a partitioned table, ``partitions`` limits the read to those
        partition values (only their folders are listed and scanned).
        """
        commit = self.current(table)
        if commit is None:
            if schema is None:
                raise FileNotFoundError(f"table {table!r} has no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if commit.parts is None:
            return reader.parquet(commit.location)
        wanted = sorted(commit.parts) if partitions is None else [p for p in partitions if p in commit.parts]
        if not wanted:
            if schema is None:
                schema = reader.parquet(commit.location).schema
            return self.spark.createDataFrame([], schema)
        return reader.parquet(*[commit.parts[p] for p in wanted])

    def write(
        self,
        table: str,
        df: DataFrame,
        tag: str | None = None,
        columns: list[str] | None = None,
        checks: dict[str, Column] | None = None,
        sort_within: list[str] | None = None,
        partition_by: str | None = None,
        replace: list[str] | None = None,
        commit: bool = True,
    ) -> Commit:
        """Write ``df`` as the new contents of ``table`` and commit it.

        With ``commit=False`` readers keep seeing the old contents until the
        returned commit is passed to ``publish``.

        The row count, and the number of rows failing each of ``checks``
        (boolean columns of ``df``, true on a violation), are observed while
        the data is written, so it is scanned once.  If any check counts a
        violation the version is left uncommitted, the table keeps its previous
        contents and ``IntegrityError`` is raised.  ``columns`` selects and
        orders the written columns after the checks are evaluated;
        ``sort_within`` orders rows inside each output file.

        With ``partition_by`` (a column of ``df``, not stored in the files)
        the table is written one folder per value.  With ``replace`` as well,
        only those partition values are replaced: ``df`` holds their complete
        new rows, and every other partition keeps its current folder.
        """
        checks = checks or {}
        previous = self.current(table) if replace is not None else None
        if previous is not None and previous.parts is None and previous.rows:
            raise ValueError(f"{table} is not partitioned, so no part of it can be replaced")
        numbers = self._commit_numbers(table)
        number = (numbers[-1] + 1) if numbers else 1
        location = f"{self.root}/{table}/v{number:010d}-{uuid.uuid4().hex[:8]}"
        observation = Observation(f"write_{table}_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        metrics += [F.count_if(cond).alias(f"check_{i}") for i, cond in enumerate(checks.values())]
        out = df.observe(observation, *metrics)
        if columns is not None:
            out = out.select(*columns, *([partition_by] if partition_by else []))
        if sort_within:
            # The file writer needs partition values first; leading with them
            # keeps the requested order inside each partition's files.
            out = out.sortWithinPartitions(*([partition_by] if partition_by else []), *sort_within)
        writer = out.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(location)
        observed = observation.get
        failed = {
            name: int(observed.get(f"check_{i}", 0) or 0)
            for i, name in enumerate(checks)
            if int(observed.get(f"check_{i}", 0) or 0) > 0
        }
        if failed:
            raise IntegrityError(f"{table} not written, violations found: {failed}")
        rows = int(observed.get("rows", 0) or 0)
        doc = {"location": location, "tag": tag, "rows": rows}
        if partition_by:
            parts, part_rows = self._written_parts(location, partition_by)
            if previous is not None and previous.parts is not None:
                for value, path in previous.parts.items():
                    if value not in replace and value not in parts:
                        parts[value] = path
                        part_rows[value] = int(previous.part_rows.get(value, 0))
            doc.update(parts=parts, part_rows=part_rows, rows=sum(part_rows.values()))
        written = Commit(number, location, tag, doc["rows"], doc.get("parts"), doc.get("part_rows"))
        if commit:
            self.publish({table: written})
        return written

    def publish(self, written: dict[str, Commit]) -> None:
        """Make written versions the current contents of their tables."""
        for table, c in written.items():
            doc = {"location": c.location, "tag": c.tag, "rows": c.rows}
            if c.parts is not None:
                doc.update(parts=c.parts, part_rows=c.part_rows)
            self._create_commit(table, c.number, doc)

    def unused_folders(self, table: str) -> list[str]:
        """Version folders that hold nothing of the table's current contents; they are listed, never deleted.

        A folder that a running write has not committed yet is listed too.
        """
        commit = self.current(table)
        root = self._Path(f"{self.root}/{table}")
        if commit is None or not self._fs.exists(root):
            return []
        used = {self._Path(p).toUri().getPath() for p in [commit.location, *(commit.parts or {}).values()]}
        folders = [s.getPath() for s in self._fs.listStatus(root) if s.isDirectory() and s.getPath().getName() != _COMMITS]
        return sorted(f.toString() for f in folders if not any(f"{u}/".startswith(f"{f.toUri().getPath()}/") for u in used))

    def _written_parts(self, location: str, partition_by: str) -> tuple[dict, dict]:
        """Partition folders of a fresh version and their row counts (one small job)."""
        unescape = self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        root = self._Path(location)
        parts = {}
        prefix = f"{partition_by}="
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                parts[unescape(name[len(prefix):])] = status.getPath().toString()
        part_rows = {value: 0 for value in parts}
        if parts:
            value = F.regexp_extract(F.input_file_name(), f"/{partition_by}=([^/]*)/[^/]*$", 1)
            counted = self.spark.read.parquet(*parts.values()).groupBy(value.alias("value")).count().collect()
            folders = {self._Path(path).toUri().getRawPath().rsplit("=", 1)[1]: value for value, path in parts.items()}
            for row in counted:
                part_rows[folders[row["value"]]] = int(row["count"])
        return parts, part_rows

    def write_empty(self, table: str, schema: T.StructType, tag: str | None = None) -> Commit:
        return self.write(table, self.spark.createDataFrame([], schema), tag=tag)

    def _create_commit(self, table: str, number: int, doc: dict) -> None:
        d = self._commit_dir(table)
        self._fs.mkdirs(d)
        path = self._Path(f"{self.root}/{table}/{_COMMITS}/{number:010d}.json")
        # create(path, overwrite=False) fails if another writer committed first.
        stream = self._fs.create(path, False)
        try:
            stream.write(bytearray(json.dumps(doc).encode("utf-8")))
        finally:
            stream.close()
