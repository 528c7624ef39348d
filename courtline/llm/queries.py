"""The text operators applied to whole tables of one data folder.

Each function takes ``(spark, data_dir)`` and reads ``documents``, ``labels``,
``benchmark`` or ``pages`` there.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.byte_pairs import round_trip
from courtline.llm.compression_classifier import fit_quality, quality_score
from courtline.llm.cross_entropy import cross_entropy_difference, fit_ngrams
from courtline.llm.decontamination import benchmark_leaks
from courtline.llm.languages import fit_languages, language_of
from courtline.llm.licences import fit_licences, licence_notices
from courtline.llm.near_duplicates import near_duplicate_groups
from courtline.llm.pages import main_texts
from courtline.llm.quality import COUNTS, with_quality
from courtline.llm.resampling import resample
from courtline.llm.sampling import fold
from courtline.llm.token_files import read_token_files, write_token_files
from courtline.llm.vector_codes import codebook_digest, compress_vectors
from courtline.operators.joins import broadcast_if_small
from courtline.session import scratch_location, shared_dir

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_lines(folder: str | None = None) -> list[str]:
    """The lines of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_text().splitlines()


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, whole or nearly so; clean documents give no row."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both to compare."""
    return round_trip(_table(spark, data_dir, "documents"), rank_lines()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest are held out."""
    shared_dir(spark)
    docs = _table(spark, data_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 4, 2))
    model = fit_languages(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", language_of(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_texts(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, compression figures and the verdict of the quality rules for every document."""
    docs = with_quality(_table(spark, data_dir, "documents").select("doc_id", "text"))
    figures = (*COUNTS, "base_failed", "kept", "compressed_share", "bad_chunk_share")
    return docs.select("doc_id", *[F.col("quality")[name].alias(name) for name in figures])


def likeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those labelled good than like the whole corpus, in nats for each byte."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("is_target")).distinct()
    model = fit_ngrams(docs.join(broadcast_if_small(good), "doc_id", "left"))
    return docs.select("doc_id", cross_entropy_difference(F.col("text"), model).alias("score"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, learned from two thirds of the labelled ones; the rest are held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where("quality IS NOT NULL").select("doc_id", "quality")
    learned = docs.join(broadcast_if_small(labels.where(~fold(F.col("doc_id"), 3, 1))), "doc_id")
    scored = docs.select("doc_id", fold(F.col("doc_id"), 3, 1).alias("held_out"), quality_score(F.col("text"), fit_quality(learned)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents, one row for each."""
    docs = _table(spark, data_dir, "documents")
    return licence_notices(docs, fit_licences(docs))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies by four-word shingles, and the one document of each that is kept."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as eight codebook entries in hex, with its error and that of its label."""
    coded, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"))
    hexes = F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0")))
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"),
        F.concat_ws("", hexes).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as it stands in freshly written token files: its place, its length and a checksum of its ids."""
    folder = scratch_location(spark, "tokens")
    tokenizer = (Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE).read_text()
    write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer, END_ID)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all longer documents, drawn by how much they read like the benchmark texts."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
