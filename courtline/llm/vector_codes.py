"""Short codes for vectors: each vector is cut into parts, and each part is named by the nearest entry of a codebook.

The codebooks are learned from all vectors by rounds of assignment and averaging
(Lloyd's method).  Every part lives with its owner, a (position, entry, salt)
group: owners average the members that reside with them, and a round sends only
those parts through the shuffle whose nearest entry has changed.  The salt
spreads an entry that holds most parts over many tasks.

All arithmetic is on integers, so any order of rows gives the same codes.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.session import shared_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Differences of larger codes could leave 64 bits when squared and summed.
PLAIN_LIMIT = 1 << 28

Codebooks = list[list[list[int]]]


def _parts(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, parts: int) -> tuple[DataFrame, bool]:
    """The usable vectors as ``(id, label, variant, codes)`` with ``codes`` cut into parts, and whether they are large numbers."""
    x = F.col("vector")
    usable = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector")
    ).where(x.isNotNull() & F.coalesce(usable, F.lit(False)))
    facts = kept.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.coalesce(F.xxhash64("id"), F.lit(0))).alias("ids"),
        F.min(F.size("vector")).alias("shortest"),
        F.max(F.size("vector")).alias("longest"),
        F.max(F.greatest(F.abs(F.array_min("vector")), F.abs(F.array_max("vector")))).alias("peak"),
    ).first()
    if facts["shortest"] != facts["longest"] or (facts["longest"] or 0) % parts:
        raise ValueError(f"vectors of {facts['shortest']} to {facts['longest']} components cannot be cut into {parts} equal parts")
    large = (facts["peak"] or 0.0) * SCALE >= PLAIN_LIMIT
    width = (facts["longest"] or 0) // parts
    # Rows that share an id are told apart by their contents.
    variant = F.xxhash64("vector") if facts["ids"] < facts["rows"] else F.lit(0).cast("long")
    # try_cast, since Spark may evaluate this before it drops the unusable vectors.
    codes = F.transform("vector", lambda v: F.floor(v * SCALE).try_cast("long" if large else "int"))
    cut = F.array(*[F.slice("codes", p * width + 1, width) for p in range(parts)])
    return kept.withColumn("codes", codes).select("id", "label", variant.alias("variant"), cut.alias("codes")), large


def _first_entries(vectors: DataFrame, parts: int, entries: int) -> Codebooks:
    """The parts of the vectors with the smallest ids, by position."""
    first = [row["codes"] for row in vectors.orderBy(F.col("id").asc_nulls_last(), "codes").limit(entries).collect()]
    return [[codes[p] for codes in first] for p in range(parts)]


def _nearest(position: Column, part: Column, codebooks: Codebooks, large: bool) -> Column:
    """``(entry, error)``: the entry closest to ``part`` and their squared distance; ties go to the lower entry."""
    books = np.array(codebooks, object if large else np.int64)

    def nearest(positions: pa.Array, codes: pa.Array) -> pa.Array:
        at = positions.to_numpy(zero_copy_only=False)
        held = codes.flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1).astype(books.dtype)
        entry, error = np.zeros(len(at), np.int32), np.zeros(len(at), np.int64)
        for p in np.unique(at):
            rows = np.flatnonzero(at == p)
            distances = np.stack([((held[rows] - e) ** 2).sum(axis=1) for e in books[p]], axis=1)
            entry[rows] = distances.argmin(axis=1)
            error[rows] = distances.min(axis=1)
        return pa.StructArray.from_arrays([pa.array(entry), pa.array(error)], ["entry", "error"])

    return F.arrow_udf(nearest, "entry int, error long")(position, part)


def _averaged(members: DataFrame, codebooks: Codebooks, large: bool) -> Codebooks:
    """Every entry replaced by the rounded-down mean of its members; an entry without members stays."""
    width = len(codebooks[0][0])
    exact = "decimal(38,0)" if large else "long"
    sums = members.groupBy("position", "entry").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col("part")[i].cast(exact)).alias(f"s{i}") for i in range(width)]
    )
    updated = [list(book) for book in codebooks]
    for row in sums.collect():
        updated[row["position"]][row["entry"]] = [int(row[f"s{i}"]) // row["n"] for i in range(width)]
    return updated


def codebook_digest(codebooks: Codebooks) -> str:
    """SHA-256 of all components as decimal numbers, by position, entry and place in the part, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for entry in book for x in entry).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, Codebooks]:
    """The code of every vector, and the codebooks that the codes refer to.

    Returns one row for each usable vector: its id and label, ``entries`` (one
    codebook entry for each part) and ``error`` (the squared distance between
    the vector, in steps of 1/4096, and the entries that stand for it).

    Each codebook starts as that part of the vectors with the smallest ids; with
    fewer vectors than ``entries`` it has only as many entries.  Vectors that
    are null or hold null, NaN or infinite components are left out; an empty
    table gives no rows and empty codebooks.  Repeated rows count, and come back,
    each time.  Vectors whose length differs or doesn't divide into ``parts``, and
    errors beyond 64 bits, stop the job.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    cut, large = _parts(vectors, id_column, vector_column, label_column, parts)
    codebooks = _first_entries(cut, parts, entries)
    if not codebooks[0]:
        return cut.select("id", "label", F.array(F.lit(0)).alias("entries"), F.lit(0).cast("long").alias("error")).limit(0), codebooks

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owner = ("position", "entry", "salt")
    salt = F.pmod(F.xxhash64("id"), F.lit(-(-tasks // parts))).cast("int")
    exploded = cut.select("id", "label", "variant", salt.alias("salt"), F.posexplode("codes").alias("position", "part"))
    nearest = _nearest(F.col("position"), F.col("part"), codebooks, large)
    members = exploded.withColumn("entry", nearest["entry"]).repartition(tasks, *owner).persist(StorageLevel.MEMORY_AND_DISK)
    previous = None
    for done in range(1, rounds + 1):
        before, codebooks = codebooks, _averaged(members, codebooks, large)
        if previous is not None:
            previous.unpersist()
        if codebooks == before or done == rounds:
            break
        judged = members.withColumn("next", _nearest(F.col("position"), F.col("part"), codebooks, large)["entry"])
        staying = judged.where("next = entry").drop("next")
        moving = judged.where("next <> entry").withColumn("entry", F.col("next")).drop("next").repartition(tasks, *owner)
        # Each task takes over some old partitions and some arrivals as they are, so nothing else moves.
        previous, members = members, staying.unionByName(moving).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)

    final = members.select("id", "label", "variant", "position", _nearest(F.col("position"), F.col("part"), codebooks, large).alias("found"))
    copies = F.count_if(F.col("position") == 0)
    coded = final.groupBy("id", "label", "variant").agg(
        copies.alias("copies"),
        F.call_function("div", F.sum("found.error"), copies).alias("error"),
        *[F.max(F.when(F.col("position") == p, F.col("found.entry"))).alias(f"e{p}") for p in range(parts)],
    )
    coded = coded.select(
        "id", "label", F.array(*[f"e{p}" for p in range(parts)]).alias("entries"), "error",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    )
    coded = coded.drop("copy").checkpoint()
    members.unpersist()
    return coded, codebooks
