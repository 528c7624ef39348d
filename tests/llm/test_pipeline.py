"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCS = "doc_id long, text string, lang string"


def _prose(seed: int, n: int = 80) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(["the", "and", "ing", "on", "er", "st"], k=chance.randint(1, 3))) for _ in range(n))


def test_unmarked_and_empty_corpora_pass_the_language_stage(spark):
    docs = spark.createDataFrame([(k, _prose(k), None) for k in range(20)] + [(20, None, None), (21, "", None)], DOCS)
    assert corpus_pipeline.identified(spark, docs, "").count() == 22
    assert corpus_pipeline.identified(spark, docs.limit(0), "").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, scratch, monkeypatch):
    item = _prose(999, 30)
    rows = [(k, _prose(k), "en") for k in range(30)] + [(30, _prose(3), "en"), (31, _prose(50) + " " + item, "en"), (32, None, "en"), (33, "too short", None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/in/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/in/benchmark.parquet")
    done, stages = [], corpus_pipeline.STAGES

    def noted(name, stage):
        def call(*args):
            done.append(name)
            if name == stages[3][0] and done.count(name) == 1:
                raise RuntimeError("stopped for the test")
            return stage(*args)

        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in stages])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, f"{scratch}/in", f"{scratch}/out")
    found = corpus_pipeline.run(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert done == [name for name, _ in stages[:4]] + [name for name, _ in stages[3:]]
    assert sorted(r["doc_id"] for r in found) == list(range(30))
    assert all(r["n_tokens"] * 4 == len(r["token_ids"]) > 0 for r in found)
