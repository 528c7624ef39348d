"""Benchmark decontamination: documents that contain a benchmark item, whole or nearly so.

Everything is a DataFrame expression.

1. Windows.  A document's window for an item has as many words as the item.
   Only windows that share a five-word shingle with the item can be similar to
   it, so a shared shingle fixes where the window starts, and text without one
   is never fingerprinted.
2. Fingerprints.  Windows and items get 64-bit SimHash fingerprints over their
   words, cut into 16 blocks of 4 bits.  Two fingerprints that differ in at
   most 15 bits agree in at least one block, so looking up all 16 blocks finds
   every item within that radius; the radius is then tested on the whole
   fingerprint.
3. Similarity.  For these candidates the weighted Jaccard similarity of the full
   shingle sets decides.  A shingle that many different items share weighs less;
   shingles of the window that the item lacks weigh as much as the item's do on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.joins import broadcast_if_small
from courtline.session import shared_dir

SHINGLE_WORDS = 5
PERCENT = 80
# Shorter items than this say nothing about where a text comes from.
LEAST_ITEM_WORDS = 3
# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words, so every character counts as one.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}]"
BLOCK_BITS = 4
BLOCKS = 64 // BLOCK_BITS
RADIUS = BLOCKS - 1
_LOW_BITS = 0x1111111111111111


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; single characters in scripts without spaces."""
    between = r"[^\p{L}\p{N}]+"
    # Looking around every character takes long, so only texts that need it are split that way.
    single = F.split(F.lower(text), rf"{between}|(?<={UNSPACED})|(?={UNSPACED})")
    return F.array_remove(F.when(text.rlike(UNSPACED), single).otherwise(F.split(F.lower(text), between)), "")


def shingle_at(words: Column, i: Column) -> Column:
    """Hash of the shingle that starts at word ``i``, counted from 0."""
    return F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])


def shingles_of(words: Column) -> Column:
    """Hashes of the distinct shingles of at least five words."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
    return F.array_distinct(F.transform(starts, lambda i: shingle_at(words, i)))


def simhash(words: Column) -> Column:
    """For each of 64 bits, what most word hashes have there."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def set_bit(fingerprint: Column, bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return fingerprint.bitwiseOR(F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), set_bit)


def _in_blocks(rows: DataFrame) -> DataFrame:
    """A row for each block of the fingerprint; ``below`` has the low bit of every earlier block."""
    numbered = F.array(
        *[F.struct(F.lit(k).alias("block"), F.lit(_LOW_BITS & ((1 << BLOCK_BITS * k) - 1)).alias("below")) for k in range(BLOCKS)]
    )
    rows = rows.select("*", F.explode(numbered).alias("b")).select("*", "b.block", "b.below").drop("b")
    value = F.expr(f"shiftrightunsigned(fingerprint, {BLOCK_BITS} * block)").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    return rows.withColumn("value", value)


def _items(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    items = benchmark.select(F.col(item_id).alias("item_id"), words_of(F.col(text)).alias("words"))
    return items.where(F.size("words") >= LEAST_ITEM_WORDS).distinct().select("*", F.size("words").alias("n_words"))


def _short_leaks(docs: DataFrame, items: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents that hold an item of fewer words than a shingle, word for word."""
    found = docs.select(F.col(doc_id).alias("doc_id"), words_of(F.col(text)).alias("doc_words"))
    found = found.select("doc_id", "doc_words", F.posexplode("doc_words").alias("at", "first"))
    known = items.select("item_id", "words", "n_words", F.get("words", F.lit(0)).alias("first"))
    whole = F.slice("doc_words", F.col("at") + 1, F.col("n_words")) == F.col("words")
    found = found.join(broadcast_if_small(known), "first").where(whole)
    return found.groupBy("doc_id", "item_id").agg(F.lit(1.0).alias("similarity"), F.min("at").alias("first_word"))


def _windows(docs: DataFrame, items: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Item-sized windows at every place where a document shares a shingle with an item."""
    last = F.size("words") - SHINGLE_WORDS
    anchors = items.select("n_words", F.explode(F.sequence(F.lit(0), last)).alias("at"), "words")
    anchors = anchors.select(shingle_at(F.col("words"), F.col("at")).alias("shingle"), "at", "n_words").distinct()
    places = docs.select(F.col(doc_id).alias("doc_id"), words_of(F.col(text)).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    places = places.select("doc_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    met = places.withColumn("shingle", shingle_at(F.col("words"), F.col("i"))).join(broadcast_if_small(anchors), "shingle")
    start = F.greatest(F.lit(0), F.least(F.col("i") - F.col("at"), F.size("words") - F.col("n_words")))
    return met.select("doc_id", "n_words", start.alias("start"), F.slice("words", start + 1, F.col("n_words")).alias("window")).distinct()


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row for each document and item that it contains: ``doc_id``, ``item_id``, ``similarity`` and ``first_word``.

    ``similarity`` is that of the best window, at least 0.8, and ``first_word``
    its place in the document.  Case, punctuation and white space don't count.
    Items of three or four words have no shingle and must stand in the text word
    for word; shorter ones, null and empty ones included, are left out.  In Chinese,
    Japanese, Thai and the like every character counts as a word.  Of items that
    are just similar enough, the fingerprints miss about one in a hundred.  Rows that repeat an id count as one
    document, or one item, with several texts.
    """
    every_item = _items(benchmark, item_id, item_text)
    items, short = every_item.where(F.col("n_words") >= SHINGLE_WORDS), every_item.where(F.col("n_words") < SHINGLE_WORDS)
    shingles = items.select("item_id", "n_words", "words", F.explode(shingles_of(F.col("words"))).alias("shingle"))
    texts = items.select("words").distinct().select(F.explode(shingles_of(F.col("words"))).alias("shingle"))
    weights = texts.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighed = shingles.join(weights, "shingle").groupBy("item_id", "n_words", "words")
    weighed = weighed.agg(F.collect_list(F.struct("shingle", "weight")).alias("known"))
    weighed = weighed.withColumn("item", F.xxhash64("item_id", "words"))
    known = _in_blocks(weighed.withColumn("fingerprint", simhash(F.col("words")))).select(
        "item", "n_words", "block", "value", F.col("fingerprint").alias("item_fingerprint")
    )

    # Fingerprints and shingles are computed once, not again for every item they are compared with.
    shared_dir(docs.sparkSession)
    windows = _windows(docs, items, doc_id, text).select(
        "doc_id", "n_words", "start", simhash(F.col("window")).alias("fingerprint"), shingles_of(F.col("window")).alias("own")
    )
    windows = _in_blocks(windows.checkpoint())
    differing = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    folded = differing
    for bit in range(1, BLOCK_BITS):
        folded = folded.bitwiseOR(F.shiftrightunsigned(differing, bit))
    # A pair that agrees in several blocks is met in the first of them only.
    first_equal = folded.bitwiseAND(F.col("below")) == F.col("below")
    known = broadcast_if_small(known)
    same = (windows["n_words"] == known["n_words"]) & (windows["block"] == known["block"]) & (windows["value"] == known["value"])
    near = windows.join(known, same & (F.bit_count(differing) <= RADIUS) & first_equal)
    # Every task gets the items' fingerprints; their shingles only meet the candidates.
    near = near.select("doc_id", "start", "own", "item").join(weighed.select("item", "item_id", "known"), "item")

    shared = F.filter("known", lambda s: F.array_contains("own", s["shingle"]))
    weight = F.aggregate("known", F.lit(0.0), lambda total, s: total + s["weight"])
    common = F.aggregate(shared, F.lit(0.0), lambda total, s: total + s["weight"])
    foreign = (F.size("own") - F.size(shared)) * weight / F.size("known")
    similarity = common / (weight + foreign)
    scored = near.select("doc_id", "item_id", (-F.col("start")).alias("back"), similarity.alias("similarity"))
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", "back")).alias("best"))
    best = best.select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"))
    best = best.where(F.col("similarity") >= PERCENT / 100)
    return best if short.isEmpty() else best.unionByName(_short_leaks(docs, short, doc_id, text))
