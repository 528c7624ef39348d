"""From raw documents to token ids: five stages, each written before the next one reads it.

Every stage takes ``(spark, docs, data_dir)``; all but the last return the columns
of ``docs``.  A null text counts as empty, repeated rows are copies of each other,
and an empty table gives an empty table.  A run with a ``folder`` of its own can be
stopped and started again: it goes on after the last stage that was finished.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.byte_pairs import token_functions
from courtline.llm.decontamination import benchmark_leaks
from courtline.llm.languages import UNKNOWN, fit_languages, language_of
from courtline.llm.near_duplicates import near_duplicate_groups
from courtline.llm.quality import base_failed, quality_measures
from courtline.llm.queries import rank_lines
from courtline.operators.joins import broadcast_if_small
from courtline.session import scratch_location, shared_dir

# A longer text is rejected if less of it than this is common in any language.
LEAST_KNOWN_SHARE = 0.2
SHORT_CHARS = 50


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; the filters learn from the documents' own language marks.

    Where no document is marked there is nothing to judge by, and all stay.
    """
    shared_dir(spark)
    model = fit_languages(docs)
    if model is None:
        return docs
    found = language_of(F.col("text"), model)
    plausible = (found["known_share"] >= LEAST_KNOWN_SHARE) | (F.length("text") < SHORT_CHARS)
    return docs.where((found["lang_pred"] != UNKNOWN) & plausible)


def well_formed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    measures = quality_measures(F.col("text"))
    return docs.where(~base_failed(measures) & measures["in_band"])


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, by five-word shingles."""
    return _without(docs, near_duplicate_groups(docs).where("NOT kept"))


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = rejected.select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids (little-endian unsigned 32-bit) and number of tokens."""
    encode, _ = token_functions(rank_lines())
    return docs.withColumn("token_ids", encode("text")).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", identified),
    ("quality rules", well_formed),
    ("near duplicates", distinct_texts),
    ("benchmark decontamination", uncontaminated),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages applied to the documents of ``data_dir``; the tables in between stay in ``folder``, by default a new shared one.

    A stage that was finished in ``folder`` before isn't done again.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = folder or scratch_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        written = _finished(spark, f"{folder}/stage-{number}-*")
        if written is None:
            written = f"{folder}/stage-{number}-{uuid.uuid4().hex[:8]}"
            stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs


def _finished(spark: SparkSession, pattern: str) -> str | None:
    """A folder of that name which Spark wrote to the end."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None
