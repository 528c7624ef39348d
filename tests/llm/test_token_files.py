"""Token files against the tokenizers library itself."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtline.llm.token_files import read_token_files, write_token_files

SCHEMA = "ids int, doc_id long, text string, shard string"


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return (Path(folder) / "byte_bpe_50k.json").read_text()


def test_files_hold_the_ids_of_the_library_in_document_order(spark, scratch, tokenizer_json):
    # Made-up texts, among them a control string and every kind of white space.
    chance = random.Random(3)
    pieces = ["word", "It's", " ", "  ", "\n", "\t", " ", "\x1c", " ", "naïve", "漢字", "42", "…", "!?", "<|endoftext|>", "🙂", "\r\n", "x" * 300]
    rows = [(0, k * 7 - 50, "".join(chance.choices(pieces, k=chance.randrange(60))), "s") for k in range(400)]
    rows += [(0, 5000, None, "s"), (0, 5001, "", ""), (0, None, "no id", ""), (0, 5002, "long text " * 40_000, ""), rows[7], rows[7]]
    manifest = write_token_files(spark.createDataFrame(rows, SCHEMA), f"file://{scratch}/tokens", tokenizer_json, 2, shards=5)
    assert manifest.count() == 5

    library = Tokenizer.from_str(tokenizer_json)
    library.encode_special_tokens = True
    start, want = 0, []
    for _, doc, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc, start, ids))
        start += len(ids)
    found = read_token_files(spark, f"file://{scratch}/tokens").orderBy("start").collect()
    assert [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found] == want


def test_an_empty_table_gives_an_empty_manifest(spark, scratch, tokenizer_json):
    assert write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/tokens", tokenizer_json, 2).count() == 0
    assert read_token_files(spark, f"{scratch}/tokens").count() == 0
