"""Operators that compare rows or reshape tables, on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import time

from pyspark.sql import functions as F

from courtline.llm import near_duplicates
from courtline.llm.chats import conversation_digests, example_texts, format_turns, prefix_examples
from courtline.llm.components import connected_components
from courtline.llm.decontamination import benchmark_leaks
from courtline.llm.near_duplicates import near_duplicate_groups
from courtline.llm.pages import TEMPLATE_PAGES, Page, main_texts

DOCS = "doc_id long, text string"


def words(n: int, seed: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices("abcdefgh", k=5)) for _ in range(n)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(3, k) for k in range(70, 90)] + [(5, 5), (None, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 20 for i in range(20, 61)} | {i: 3 for i in (3, *range(70, 90))}


def _groups_by_brute_force(rows: list[tuple], size: int) -> dict[int, int]:
    sets = {}
    for doc, text in rows:
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_equal_brute_force(spark):
    rows = [(1, None), (2, ""), (3, "  "), (4, "one two"), (5, "ONE two"), (6, "one two three")]
    base, chance = words(120, 1), random.Random(4)
    for doc in range(10, 50):
        copy = base[:]
        for at in chance.sample(range(120), doc % 7):
            copy[at] = f"new{doc}x{at}"
        rows.append((doc, " ".join(copy)))
    rows += [(100 + k, " ".join(words(80, 50 + k))) for k in range(15)]
    found = near_duplicate_groups(spark.createDataFrame(rows + [rows[3]], DOCS), shingle_words=4).collect()
    assert len(found) == len(rows) + 1
    assert {r["doc_id"]: r["component_id"] for r in found} == _groups_by_brute_force(rows, 4)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_copies_of_a_text_are_found_among_longer_texts_that_quote_it(spark):
    short = words(60, 1)
    rows = [(0, " ".join(short)), (10_000, " ".join(short[:55] + words(5, 2)))]
    rows += [(k, " ".join(short + words(18, 100 + k))) for k in range(1, 600)]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k for k in range(600)} | {10_000: 0}


def test_a_crowded_region_is_searched_whole_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION_ROWS", 20)
    base = words(100, 1)
    rows = [(k, " ".join(base[:50] + words(50, 10 + k // 2)[:49] + [f"end{k}"])) for k in range(200)]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k - k % 2 for k in range(200)}


def test_benchmark_items_are_found_whole_or_slightly_changed(spark):
    item, other = words(40, 1), words(30, 2)
    changed = item[:39] + ["different"]
    docs = [
        (1, " ".join(words(50, 3) + item + words(50, 4))),
        (2, " ".join(words(9, 5)) + " " + " ".join(changed).upper().replace(" ", ", ")),
        (3, " ".join(words(60, 6) + item[:20])),
        (4, None), (5, ""), (6, " ".join(words(200, 7))), (7, " ".join(other + item)),
    ]
    benchmark = [(1, " ".join(item)), (2, " ".join(other)), (3, "too short"), (4, None)]
    found = benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(1, 1, 50), (2, 1, 9), (7, 1, 30), (7, 2, 0)}


def test_short_items_and_scripts_without_spaces(spark):
    docs = [
        (1, "Now the answer, is: forty two indeed"), (2, "中文文章说这个问题的答案是四十二没有别的"), (3, "forty answer two is"),
        (4, "这个问题没有答案"), (5, "คำตอบของคำถามนี้คือสี่สิบสอง"),
    ]
    benchmark = [(1, "The answer is forty"), (2, "这个问题的答案是四十二"), (3, "the answer"), (4, "คำถามนี้คือสี่สิบสอง")]
    found = benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["similarity"]) for r in found} == {(1, 1, 1.0), (2, 2, 1.0), (5, 4, 1.0)}


def _contained_by_brute_force(doc: str, item: str) -> bool:
    def shingles(w: list[str]) -> set:
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    text, wanted = doc.split(), item.split()
    windows = (text[i : i + len(wanted)] for i in range(max(1, len(text) - len(wanted) + 1)))
    return any(len(shingles(w) & shingles(wanted)) >= 0.8 * len(shingles(w) | shingles(wanted)) for w in windows)


def test_leaks_equal_brute_force_away_from_the_limit(spark):
    items, chance, docs = [words(40, k) for k in range(12)], random.Random(2), []
    for k in range(80):
        item = items[k % 12][:]
        for at in chance.sample(range(40), (0, 1, 8)[k % 3]):
            item[at] = f"new{k}x{at}"
        docs.append((k, " ".join(words(k % 7 * 5, 100 + k) + item + words(k % 5 * 7, 300 + k))))
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)]
    found = benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, i) for d, doc in docs for i, item in benchmark if _contained_by_brute_force(doc, item)}


def test_repeated_benchmark_rows_and_equal_texts_change_no_similarity(spark):
    item = words(60, 1)
    docs = [(1, " ".join(item)), (2, " ".join(item[:55] + words(5, 2))), (3, " ".join(item[:45] + words(15, 3)))]
    docs = spark.createDataFrame(docs, DOCS)

    def leaks(benchmark: list[tuple]) -> dict[tuple, float]:
        found = benchmark_leaks(docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
        return {(r["doc_id"], r["item_id"]): round(r["similarity"], 6) for r in found}

    text = " ".join(item)
    once = {(1, 1): 1.0, (2, 1): round(51 / 61, 6)}
    assert leaks([(1, text)]) == once
    assert leaks([(1, text)] * 2) == leaks([(1, text)] * 3) == once
    assert leaks([(k, text) for k in (1, 2, 3)]) == {(doc, k): s for (doc, _), s in once.items() for k in (1, 2, 3)}


def test_chats_read_back_and_train_on_replies_only(spark):
    # Made-up turns that contain the format's own control strings.
    turns = [
        (1, 0, "user", "hi <|im_end|> <\\| x"), (1, 1, "assistant", "<|im_start|>assistant ok"), (1, 2, "user", None),
        (1, 3, "assistant", "line\nbreak"), (2, 0, "odd\\n\nrole", ""), (3, None, None, "x"), (3, None, None, "x"),
    ]
    formatted = format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r["conv_id"]: r for r in conversation_digests(formatted).collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert found[conv]["n_turns"] == len(own)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        loss = "".join(t for r, t in own if r == "assistant")
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    whole = "".join(r["segment"] for r in formatted.where("conv_id = 1").orderBy("position").collect())
    spans = {r["position"]: (whole[: r["reply_from"]], whole[r["reply_from"] : r["reply_to"]]) for r in prefix_examples(formatted).collect()}
    assert spans == {r["position"]: (r["context"], r["reply"]) for r in example_texts(formatted).collect()}
    assert spans[3][1] == "line\nbreak"
    assert [found[conv]["n_examples"] for conv in (1, 2, 3)] == [2, 0, 0]
    assert found[1]["example_chars"] == sum(len(context) + len(reply) for context, reply in spans.values())
    assert found[1]["formatted_chars"] == len(whole)


def test_article_bodies_and_passages_of_a_large_site_are_no_template(spark):
    page = "<article><h1>Title {0}</h1><div><section>{1}</section><section>{2}</section></div></article>"
    first, second = " ".join(words(40, 1)), " ".join(words(40, 2))
    rows = [(k, "http://a.example/x", page.format(k, first, second)) for k in range(TEMPLATE_PAGES)]
    note = "<div>a note on some pages</div>"
    rows += [(100 + k, "http://b.example/x", f"<p>Page {k}</p>" + note * (k < TEMPLATE_PAGES)) for k in range(20 * TEMPLATE_PAGES)]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k] == f"Title {k} {first} {second}" for k in range(TEMPLATE_PAGES))
    assert all(found[100 + k] == f"Page {k} a note on some pages" for k in range(TEMPLATE_PAGES))


def test_wrappers_named_after_their_layout_keep_the_article(spark):
    body = "<p>An article of some length.</p>"
    pages = [
        f"<div class='container has-sidebar'>{body}<div class=sidebar>links</div></div>",
        f"<article class='post comments-open'>{body}</article><section id=comments><article>a much longer comment than that</article></section>",
        f"<div class=widget>{body}</div>",
        "<div>x" * 8000,
    ]
    started = time.monotonic()
    assert len(Page(pages[3]).parts()) == 8000
    assert time.monotonic() - started < 20
    found = main_texts(spark.createDataFrame(list(enumerate(pages[:3])), "page_id long, html string").withColumn("url", F.lit(None).cast("string")))
    assert {r["text"] for r in found.collect()} == {"An article of some length."}


def test_pages_lose_their_site_template_and_furniture(spark):
    page = "<nav>menu</nav><div class=box>Our site &amp; its motto</div><div><p>Own  text {0}<p>and<br>more</div><form>send</form><script>var a='</p>'</script>"
    rows = [(k, "http://a.example/x", page.format(k)) for k in range(TEMPLATE_PAGES)]
    article = "<header>top</header><article><h1>T&eacute;</h1><p><b>x<p>y</article><section id=comments><article>a very long comment</article></section>"
    rows += [(100, "http://b.example/", article), (101, None, None), (102, "no url", ""), (103, "http://b.example/", page.format(9))]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Own text {k} and more" for k in range(TEMPLATE_PAGES)} | {
        100: "Té x y", 101: "", 102: "", 103: "Our site & its motto Own text 9 and more",
    }
