"""Operators that score or transform one text at a time, against plain Python versions and made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F

from courtline.llm.byte_pairs import SPLIT_PATTERN, read_ranks, round_trip, token_functions
from courtline.llm.compression_classifier import fit_quality, quality_score
from courtline.llm.cross_entropy import cross_entropy_difference, fit_ngrams
from courtline.llm.languages import fit_languages, language_of
from courtline.llm.licences import Words, _examples, _notices, fit_licences, licence_notices, train
from courtline.llm.quality import CHUNK_BYTES, COUNTS, _compression, with_quality
from courtline.llm.queries import rank_lines
from courtline.llm.words import SpanHasher, text_bytes
from courtline.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", "  ", "a", " \n\n x  y", "it's we'll\t\n  x", "<|endoftext|>", "é日本語 ½²", "ab" * 2000, "=-" * 300 + "=" * 99, "one  two \x1c x"]


def made_up_texts(n: int, syllables: str, seed: int = 1, words: int = 60) -> list[str]:
    chance = random.Random(seed)
    parts = syllables.split()
    return [" ".join("".join(chance.choices(parts, k=chance.randint(1, 3))) for _ in range(words)) + "." for _ in range(n)]


def table(spark, texts, **columns):
    names = ["doc_id", "text", *columns]
    return spark.createDataFrame(list(zip(range(len(texts)), texts, *columns.values())), "doc_id long, text string" + "".join(f", {c} {'int' if c == 'good' else 'string'}" for c in names[2:]))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_equal_those_of_another_encoder_and_decode_to_the_text(spark):
    lines = rank_lines()
    known = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines), special_tokens={})
    chance = random.Random(7)
    texts = ODD_TEXTS + ["".join(chance.choices(" \n\t'stre1²½é日,.!", k=12)) for _ in range(300)]
    encode, decode = token_functions(lines)
    rows = table(spark, texts).select("doc_id", encode("text").alias("ids")).withColumn("back", decode("ids")).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert bytes(row["ids"]) == b"".join(i.to_bytes(4, "little") for i in known.encode_ordinary(text))
        assert bytes(row["back"]).decode() == text
    both = round_trip(table(spark, texts), lines).collect()
    assert {(r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in both} == {(r["doc_id"], bytes(r["ids"]), bytes(r["back"])) for r in rows}


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, places, seen, duplicates = WORD.findall(text), defaultdict(list), set(), 0
    for k in range(len(words) - 4):
        places[tuple(words[k : k + 5])].append(k)
    for line in text.split("\n"):
        if WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(5)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), duplicates, len(repeated)


def test_quality_counts_equal_a_plain_version(spark):
    texts = ODD_TEXTS + ["a b\na b\n \n a b\na b", "x y z v w q x y z v w é#", "é è\n" * 30] + made_up_texts(20, "th re on é", words=40)
    rows = with_quality(table(spark, texts, quality=["clash"] * len(texts))).collect()
    assert {r["doc_id"]: tuple(r["quality"][c] for c in COUNTS) for r in rows} == {i: _counts(t) for i, t in enumerate(texts)}


def test_compression_bands_reject_repetition_and_noise_only(spark):
    prose = made_up_texts(1, "the re on and ing es er st", words=900)[0]
    noise = "".join(random.Random(3).choices([chr(c) for c in range(33, 127)], k=9000))
    rows = with_quality(table(spark, [prose, "word and " * 900, " ".join(noise[i : i + 6] for i in range(0, 9000, 6))])).orderBy("doc_id").collect()
    assert [r["quality"]["in_band"] for r in rows] == [True, False, False]


def test_languages_are_told_apart(spark):
    shared_dir(spark)
    texts = made_up_texts(80, "the and ing ion er", 1) + made_up_texts(80, "ich und sch ein keit", 2)
    model = fit_languages(table(spark, texts, lang=["en"] * 80 + ["de"] * 80))
    unseen = made_up_texts(20, "the and ing ion er", 5) + made_up_texts(20, "ich und sch ein keit", 6) + [None, "", "12 34"]
    rows = table(spark, unseen).select("doc_id", language_of(F.col("text"), model).alias("l")).orderBy("doc_id").collect()
    assert [r["l"]["lang_pred"] for r in rows] == ["en"] * 20 + ["de"] * 20 + ["und"] * 3
    assert all(0 <= r["l"]["score"] <= 1 for r in rows)
    assert fit_languages(table(spark, [None], lang=["en"])) is None


def test_a_hundred_languages_fit_into_one_filter(spark):
    shared_dir(spark)
    texts = {f"l{k:03d}": " ".join(f"{chr(1000 + 3 * k)}{chr(1001 + 3 * k)}{c}" for c in "abcdefgh") for k in range(100)}
    model = fit_languages(spark.createDataFrame(list(texts.items()), "lang string, text string"))
    rows = spark.createDataFrame(list(texts.items()), "lang string, text string").select("lang", language_of(F.col("text"), model).alias("l")).collect()
    assert len(rows) == 100 and all(r["l"]["lang_pred"] == r["lang"] for r in rows)


def test_a_rare_language_is_learned_beside_a_frequent_one(spark):
    shared_dir(spark)
    rows = [(f"the river and the house number {k} are over there", "en") for k in range(3_000)]
    rows += [(f"река и дом под номером {k} находятся там", "ru") for k in range(3)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), max_rows=50)
    assert model.languages == ("en", "ru")
    found = spark.createDataFrame([("дом и река",)], "text string").select(language_of(F.col("text"), model).alias("l")).first()["l"]
    assert found["lang_pred"] == "ru" and found["known_share"] > 0.2


def test_quality_scores_of_unseen_texts(spark):
    good, bad = made_up_texts(150, "the and ing ion er", 1), [t.upper().replace(" ", "!! ") for t in made_up_texts(150, "the and ing ion er", 2)]
    model = fit_quality(table(spark, good + bad, good=[1] * 150 + [0] * 150), quality="good")
    unseen = made_up_texts(10, "the and ing ion er", 8) + [t.upper().replace(" ", "!! ") for t in made_up_texts(10, "the and ing ion er", 9)] + [None, ""]
    scores = [r["s"] for r in table(spark, unseen).select("doc_id", quality_score(F.col("text"), model).alias("s")).orderBy("doc_id").collect()]
    assert min(scores[:10]) > 0.5 > max(scores[10:20]) and scores[20] == scores[21]
    assert fit_quality(table(spark, good, good=[1] * 150), quality="good") is None


def test_text_like_the_target_scores_higher(spark):
    target, other = made_up_texts(40, "the and ing ion er", 1), made_up_texts(120, "ich und sch ein keit", 2)
    docs = table(spark, target + other + [None]).withColumn("is_target", F.col("doc_id") < 40)
    model = fit_ngrams(docs)
    rows = docs.select("doc_id", cross_entropy_difference(F.col("text"), model).alias("s")).orderBy("doc_id").collect()
    assert min(r["s"] for r in rows[:40]) > 0 > max(r["s"] for r in rows[40:160])
    assert rows[160]["s"] == 0


def test_scores_depend_on_the_text_alone(spark):
    texts = made_up_texts(60, "the and ing ion er", 1, words=9) + ["", "a", None]
    docs = table(spark, texts).withColumn("is_target", F.col("doc_id") % 3 == 0)
    model = fit_ngrams(docs)

    def scores(rows) -> dict:
        return {r["doc_id"]: r["s"] for r in rows.select("doc_id", cross_entropy_difference(F.col("text"), model).alias("s")).collect()}

    assert scores(docs.coalesce(1)) == scores(docs.coalesce(1).sortWithinPartitions(F.desc("doc_id")))


def test_noise_at_the_end_of_a_text_is_measured():
    clean = made_up_texts(1, "the re on and ing es er st", words=900)[0][: CHUNK_BYTES + 10].encode()
    compressor = zstandard.ZstdCompressor(level=3)
    assert _compression(clean, compressor)[1] == 0
    assert _compression(clean + b"a" * (CHUNK_BYTES - 20), compressor)[1] > 0


def test_licence_notices_are_found_and_prose_is_not(spark):
    model = train(made_up_texts(300, "the and ing ion er li cen se", 1, words=12))
    texts = ["Some words.\nReleased under the MIT License.\nmore", "the license of it", None, "", "Licensed under CC BY-NC 4.0.\nAll rights reserved."]
    rows = licence_notices(table(spark, texts), model).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in rows) == [(0, 1, "mit"), (4, 0, "cc-by-nc"), (4, 1, "unknown")]


def test_licences_are_learned_beside_any_corpus(spark):
    prose = made_up_texts(200, "the and ing ion er li cen se", 1, words=90)
    docs = table(spark, [*prose, "Some words.\n\nReleased under the MIT License.", None, "", " \n \n"])
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in licence_notices(docs, fit_licences(docs)).collect()] == [(200, 2, "mit")]
    empty = docs.where("false")
    assert licence_notices(empty, fit_licences(empty)).isEmpty()


# Standard headers with the line breaks they usually come with.
WRAPPED_NOTICES = {
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a
copy of this software and associated documentation files (the "Software"),
to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software""",
    "apache": """Licensed under the Apache License, Version
2.0 (the "License"); you may not use this
file except in compliance with the License.
You may obtain a copy of the License at""",
}


def test_wrapped_notices_are_found_once_wherever_they_stand():
    prose = made_up_texts(300, "the and ing ion er li cen se", 1, words=40)
    model, hasher = train(prose), SpanHasher()
    for family, notice in WRAPPED_NOTICES.items():
        for text in (notice, f"{prose[0]}\n\n{notice}\n\n{prose[1]}", " ".join([*prose[:20], *notice.split(), *prose[20:40]])):
            found = _notices(*text_bytes(pa.array([prose[2], text])), model, hasher)
            assert [(row, named) for row, _, named, *_ in found] == [(1, family)]
            assert found == [(1, *rest) for _, *rest in _notices(*text_bytes(pa.array([None, text])), model, hasher)]


def test_licence_probabilities_match_how_often_they_are_right():
    prose = made_up_texts(600, "the and ing ion er li cen se", 1, words=25)
    model = train(prose[:300])
    texts, labels = _examples(prose[300:])
    words = Words.of(*text_bytes(pa.array(texts)), SpanHasher())
    edges = np.searchsorted(words.rows, np.arange(len(texts) + 1))
    likely = model.probabilities(words, edges[:-1], edges[1:])
    assert abs(likely.max(axis=1).mean() - (likely.argmax(axis=1) == labels).mean()) < 0.03
