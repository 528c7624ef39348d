"""Near duplicates: MinHash signatures propose, full shingle sets decide.

Documents are linked when their sets of distinct word shingles have a Jaccard
similarity of at least ``percent`` / 100, and grouped by the links.

1. Documents with the same set form one class; only its smallest id goes on.
2. Each class gets a MinHash signature.  Sixteen times (the trees) the classes
   are divided into regions that agree in three slots of it.  In a region every
   two classes are compared whose sizes and signatures are close enough for a
   link, unless others connect them already.  A region with more rows than one
   task should compare is dealt out in blocks, every pair of blocks to its own
   task, so its cost may grow with the square of its rows.
3. What the proposals connect is a family.  The full sets of each family are
   brought together once and every pair in it is compared exactly.  A family
   with more shingles than one task should hold is dealt out in blocks, every
   pair of blocks to its own task.

A link of exactly 80 % is missed by all trees about once in 100,000 times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.words import SpanHasher, blocks, lower_ascii, shingle_sets, text_bytes
from courtline.operators.joins import broadcast_if_small
from courtline.session import shared_dir

TREES = 16
TREE_SLOTS = 3
SKETCH_SLOTS = 64
# Standard errors by which an estimate may fall short of the wanted similarity.
SLACK = 4.5
BLOCK_SHINGLES = 500_000
REGION_ROWS = 20_000

_FACTORS = np.random.default_rng(20240229).integers(0, 1 << 63, SKETCH_SLOTS, np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest of every hash function over a non-empty set, as 32-bit numbers."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 512):
        lowest = np.minimum(lowest, (shingles[first : first + 512, None] * _FACTORS).min(axis=0))
    return (lowest >> np.uint64(32)).astype(np.uint32)


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    hasher = SpanHasher()
    for block in blocks(batches, "text"):
        data, bounds = text_bytes(block.column("text"))
        yield block, shingle_sets(lower_ascii(data), bounds, shingle_words, hasher)


def _sign(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for block, sets in _sets(batches, shingle_words):
        keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        signatures = [minhash(s).astype(">u4").tobytes() if len(s) else None for s in sets]
        yield pa.record_batch(
            [block.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "signature"],
        )


def _propose(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs that connect what may be linked in each region; takes rows in the order of region and size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        regions = batch["region"].to_numpy()
        if not len(regions):
            continue
        last = int(np.searchsorted(regions, regions[-1]))
        if held and regions[0] != held[-1]["region"][-1].as_py():
            yield _region_pairs(pa.Table.from_batches(held), percent)
            held = []
        if last:
            yield _region_pairs(pa.Table.from_batches([*held, batch.slice(0, last)]), percent)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _region_pairs(pa.Table.from_batches(held), percent)


def _region_pairs(table: pa.Table, percent: int) -> pa.RecordBatch:
    """The pairs of some whole regions."""
    regions, ids, sizes = (table[name].to_numpy() for name in ("region", "doc_id", "n_shingles"))
    close = (regions[1:] == regions[:-1]) & (100 * sizes[:-1] >= percent * sizes[1:])
    # Rows are in order of size, so a gap between neighbours separates all rows on its sides.
    edges = np.flatnonzero(np.r_[True, ~close, True])
    pairs = [np.zeros((0, 2), np.int64)]
    if close.any():
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH_SLOTS)
        for k in np.flatnonzero(np.diff(edges) > 1).tolist():
            run = slice(edges[k], edges[k + 1])
            pairs.append(ids[run][close_pairs(sizes[run], sketches[run], percent)])
    a, b = np.concatenate(pairs).T
    return pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def close_pairs(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of rows, given in order of size, that connect all rows whose sizes and sketches allow a link."""
    wanted = percent / 100
    least = SKETCH_SLOTS * (wanted - SLACK * np.sqrt(wanted * (1 - wanted) / SKETCH_SLOTS))
    ends = np.searchsorted(percent * sizes, 100 * sizes, "right")
    roots = np.arange(len(sizes))
    found = [np.zeros((0, 2), np.int64)]
    for i in range(len(sizes) - 1):
        others = i + 1 + np.flatnonzero(roots[i + 1 : ends[i]] != roots[i])
        if not len(others):
            continue
        equal = np.bitwise_count(np.packbits(sketches[others] == sketches[i]).view(np.uint64))
        joined, first = np.unique(roots[others[equal >= least]], return_index=True)
        if len(joined):
            met = others[equal >= least][first]
            found.append(np.stack([np.full(len(met), i), met], axis=1))
            roots[np.isin(roots, joined)] = roots[i]
    return np.concatenate(found)


def _attach_sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for block, sets in _sets(batches, shingle_words):
        held = pa.array([s.tobytes() for s in sets], pa.binary())
        yield pa.record_batch([block.column(c) for c in ("doc_id", "family", "blocks")] + [held], ["doc_id", "family", "blocks", "shingles"])


def link_roots(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one in its group of linked sets; all pairs are compared exactly."""
    sizes = np.array([len(s) for s in sets])
    _, members = np.unique(np.concatenate(sets), return_inverse=True)
    edges = np.r_[0, np.cumsum(sizes)]
    marked = np.zeros(int(members.max()) + 1, bool)
    roots = np.arange(len(sets))
    for i in range(len(sets) - 1):
        if (roots == roots[0]).all():
            break
        own = members[edges[i] : edges[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[members[edges[i] :]], edges[i:-1] - edges[i], dtype=np.int64)
        marked[own] = False
        linked = roots[i:][100 * shared >= percent * (sizes[i] + sizes[i:] - shared)]
        roots[np.isin(roots, linked)] = linked.min()
    return roots


def _compare(group: pa.Table, percent: int) -> pa.Table:
    group = group.take(pc.sort_indices(group["doc_id"]))
    ids = group["doc_id"].to_numpy()
    roots = link_roots([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent)
    linked = roots != np.arange(len(ids))
    return pa.table({"a": ids[roots[linked]], "b": ids[linked]})


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's group: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links lead to, and ``kept`` is true
    for the document that bears it.  Words are lower-cased for A-Z only.  A
    text with fewer words than a shingle has one shingle, all its words; a text
    without words (or null) has none and is linked with nothing.  Repeated rows
    return as often as they came, with one answer.  Rows without an id are
    linked with nothing and kept.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = rows.mapInArrow(
        partial(_sign, shingle_words=shingle_words), "doc_id long, n_shingles long, set_key binary, signature binary"
    ).checkpoint()

    named = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    classes = named.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    first = named.join(classes, ["set_key", "doc_id"]).dropDuplicates(["doc_id", "set_key"])
    slots = F.substring("signature", 1, SKETCH_SLOTS * 4)
    sketch = F.concat(*[F.substring(slots, 4 * k + 4, 1) for k in range(SKETCH_SLOTS)])
    width = TREE_SLOTS * 4
    # Regions of equal hash are compared as one, which loses nothing.
    trees = F.array(*[F.xxhash64(F.lit(t), F.substring("signature", t * width + 1, width)) for t in range(TREES)])
    forest = first.select("doc_id", "n_shingles", sketch.alias("sketch"), F.explode(trees).alias("region"))
    regions = _dealt_regions(forest).repartition("region").sortWithinPartitions("region", "n_shingles", "doc_id")
    proposals = regions.mapInArrow(partial(_propose, percent=percent), "a long, b long").distinct()
    families = connected_components(proposals).withColumnRenamed("component", "family")

    links = _exact_links(rows, first, families, shingle_words, percent)
    groups = connected_components(links).select(F.col("id").alias("first_id"), F.col("component").alias("group_id"))
    groups = classes.withColumnRenamed("doc_id", "first_id").join(groups, "first_id", "left")
    groups = groups.select("set_key", F.coalesce("group_id", "first_id").alias("group_id"))
    found = signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _block_pairs(row_id: str, shares: str) -> Column:
    """Numbers of all pairs of blocks that hold a row, if its group is dealt out in ``shares`` blocks."""
    share = F.pmod(F.xxhash64(row_id), F.col(shares)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), F.col(shares) - 1), lambda other: F.least(share, other) * F.col(shares) + F.greatest(share, other)
    )


def _dealt_regions(forest: DataFrame) -> DataFrame:
    """The rows of all regions; one too large for a task becomes a region for each pair of its blocks."""
    shares = F.ceil(F.count("*") / REGION_ROWS).cast("int")
    crowded = forest.groupBy("region").agg(shares.alias("shares")).where("shares > 1").checkpoint()
    if crowded.isEmpty():
        return forest
    dealt = forest.join(broadcast_if_small(crowded), "region", "left")
    blocks_of = F.when(F.col("shares").isNull(), F.array(F.lit(0))).otherwise(_block_pairs("doc_id", "shares"))
    dealt = dealt.select("doc_id", "n_shingles", "sketch", "region", F.explode(blocks_of).alias("block"))
    return dealt.withColumn("region", F.xxhash64("region", "block")).drop("block")


def _exact_links(rows: DataFrame, first: DataFrame, families: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that connect each family's groups, from full sets; families too large for one task go in pairs of blocks."""
    sized = families.join(first.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    shares = sized.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("shares"))
    dealt = sized.join(shares, "family")
    members = dealt.select(F.col("id").alias("doc_id"), "family", _block_pairs("id", "shares").alias("blocks")).checkpoint()
    sets = rows.join(broadcast_if_small(members), "doc_id").mapInArrow(
        partial(_attach_sets, shingle_words=shingle_words), "doc_id long, family long, blocks array<int>, shingles binary"
    )
    sets = sets.select("doc_id", "family", F.explode("blocks").alias("block"), "shingles")

    def compare(group: pa.Table) -> pa.Table:
        return _compare(group, percent)

    return sets.groupBy("family", "block").applyInArrow(compare, "a long, b long")
