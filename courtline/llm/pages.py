"""Main text of web pages, after removing what a site repeats on its pages.

Elements whose name or class says that they are no article text (menus, forms,
adverts, comments and so on) are left out.  Of the rest, every element subtree
but paragraphs and the article's own lists and tables is hashed, and Spark counts on how many
different pages of a host each hash occurs.  Subtrees that recur on a good share
of them are the site's template and are deleted, whatever their mark-up is
called, unless that would take most of a marked article.  What is left of the
article, or of the page if it marks none, is the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.joins import broadcast_if_small
from courtline.session import scratch_location

# A subtree is part of the template from this many different pages of a host on,
# if they are also at least this share of the host's different pages.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.1
# Pages with template subtrees that are sent to every task rather than shuffled.
TEMPLATE_ROWS = 100_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var".split()
)
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
# Elements that end when a sibling of the same kind begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_SIBLINGS = frozenset("ul ol dl table article main body".split())
NO_TEXT = frozenset(
    "aside audio button canvas dialog footer form head iframe input menu nav noscript object script select style svg template textarea title video".split()
)
NO_TEXT_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
NO_TEXT_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
ARTICLE_TEXT = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split())
# Single paragraphs are text even where many pages of a site share them.
PARAGRAPHS = frozenset("blockquote figcaption h1 h2 h3 h4 h5 h6 p pre".split())
PAGE = frozenset(("", "html", "body"))

# A class with one of these words tells how its element is laid out, not what it holds: has-sidebar, comments-open.
STATE_WORDS = frozenset("closed disabled enabled has is no not open with without".split())
# Elements nested deeper than browsers nest them become siblings, as there.
MAX_DEPTH = 512

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """A page's elements in the order of their start tags, and its text with the element that holds each part."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.unwanted, self.named = [""], [-1], [False], [False]
        self.texts: list[tuple[int, str]] = []
        self.marked = False
        self._open = [0]
        self.feed(html)
        self.close()

    def _end(self, depth: int) -> None:
        """Close every open element from ``depth`` on; the end of a block separates words."""
        if any(self.tags[node] not in INLINE for node in self._open[depth:]):
            self.texts.append((self._open[depth], " "))
        del self._open[depth:]

    def _last_open(self, tags: frozenset[str] | set[str], until: frozenset[str] = frozenset()) -> int:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                return depth
            if tag in until:
                break
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.texts.append((self._open[-1], " "))
            return
        if tag in CLOSES_PARAGRAPH and (depth := self._last_open({"p"}, ENDS_SIBLINGS)):
            self._end(depth)
        if tag in SIBLINGS and (depth := self._last_open(SIBLINGS[tag], ENDS_SIBLINGS)):
            self._end(depth)
        if tag not in INLINE:
            self.texts.append((self._open[-1], " "))
        if len(self._open) > MAX_DEPTH:
            self._end(MAX_DEPTH)
        self.parents.append(self._open[-1])
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self.unwanted.append(tag in NO_TEXT)
        self.named.append(bool(attrs) and _named_unwanted(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if depth := self._last_open({tag}):
            self._end(depth)

    def handle_data(self, data: str) -> None:
        self.texts.append((self._open[-1], data))

    def _root(self, dropped: list[bool]) -> int:
        """The wanted article (or main part, or else the page) with the most text."""
        for kind in ("article", "main"):
            found = [n for n, tag in enumerate(self.tags) if tag == kind and not dropped[n]]
            if len(found) > 1:
                size = [0] * len(self.tags)
                for node, text in self.texts:
                    size[node] += len(text)
                for node in range(len(self.tags) - 1, 0, -1):
                    size[self.parents[node]] += size[node]
                return max(found, key=lambda n: (size[n], -n))
            if found:
                return found[0]
        return 0

    def _dropped(self, unwanted: list[bool]) -> list[bool]:
        """Which elements are unwanted or inside unwanted ones."""
        dropped = unwanted[:]
        for node in range(1, len(self.tags)):
            dropped[node] |= dropped[self.parents[node]]
        return dropped

    def parts(self) -> list[tuple[str, list[int]]]:
        """The wanted text in page order, in parts, each with the hashes of the possible template subtrees that hold it."""
        dropped = self._dropped([a or b for a, b in zip(self.unwanted, self.named)])
        if all(dropped[node] or node == 0 or text.isspace() for node, text in self.texts):
            # Names that would leave nothing don't mean what they say.
            dropped = self._dropped(self.unwanted)
        root = self._root(dropped)
        self.marked = root > 0
        inside: dict[int, tuple[int, ...]] = {root: ()}
        for node in range(root + 1, len(self.tags)):
            tag, held = self.tags[node], inside.get(self.parents[node])
            if held is None or dropped[node] or (tag == "header" and not root):
                continue
            fixed = tag in INLINE or tag in PAGE or tag in PARAGRAPHS or (root and tag in ARTICLE_TEXT)
            inside[node] = held if fixed else (*held, node)
        found: list[tuple[tuple[int, ...], list[str]]] = []
        for node, text in self.texts:
            held = inside.get(node)
            if held is None:
                text, held = " ", found[-1][0] if found else ()
            if not found or found[-1][0] != held:
                found.append((held, []))
            found[-1][1].append(text)
        keys = self._keys({node for held, _ in found for node in held})
        joined = ((" ".join("".join(texts).split()), [keys[n] for n in held]) for held, texts in found)
        return [(text, held) for text, held in joined if text]

    def _keys(self, nodes: set[int]) -> dict[int, int]:
        """Hashes of whole subtrees: an element's name and texts, and the hashes of the elements in it."""
        content = [[f"<{tag}>"] for tag in self.tags]
        for node, text in self.texts:
            content[node].append(text)
        keys = {}
        for node in range(len(self.tags) - 1, -1, -1):
            own = content[node]
            # Inner elements come last to first, as they are numbered after the outer ones.
            hashed = xxhash.xxh3_64_intdigest("".join(own).encode("utf-8", "replace")) - (1 << 63)
            if node in nodes:
                keys[node] = hashed
            if node:
                content[self.parents[node]].append(f"<{hashed}>")
        return keys


def _named_unwanted(tag: str, attrs: dict[str, str | None]) -> bool:
    """Whether an element's role, class or id says that it holds no article text."""
    if tag in PAGE or tag == "main":
        return False
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
    parts = [{w.lower() for w in _NAME_PARTS.findall(name)} for name in names]
    words = {word for name in parts if STATE_WORDS.isdisjoint(name) for word in name}
    return (attrs.get("role") or "") in NO_TEXT_ROLES or "hidden" in attrs or not NO_TEXT_WORDS.isdisjoint(words)


_PARTS = pa.list_(pa.struct([("text", pa.string()), ("keys", pa.list_(pa.int64()))]))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = [Page(html or "") for html in batch.column("html").to_pylist()]
        parts = [[{"text": t, "keys": k} for t, k in page.parts()] for page in read]
        marked = pa.array([page.marked for page in read], pa.bool_())
        keys = [sorted({key for part in page for key in part["keys"]}) for page in parts]
        wholes = [xxhash.xxh3_64_intdigest("\0".join(p["text"] for p in page).encode("utf-8", "replace")) - (1 << 63) for page in parts]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(wholes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.record_batch([*columns, marked, pa.array(parts, _PARTS)], ["page_id", "url", "page", "keys", "marked", "parts"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``page_id``, ``url`` and ``html``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space.  A page without main text, or
    without html, has the empty text.  A subtree counts once for each distinct
    page of its host, so copies of one page make no template; pages whose url is
    null or no url have no host and no template.  Repeated rows return as often
    as they came.
    """
    spark = pages.sparkSession
    parsed = scratch_location(spark, "pages")
    schema = "page_id long, url string, page long, keys array<long>, marked boolean, parts array<struct<text string, keys array<long>>>"
    pages.select("page_id", "url", "html").mapInArrow(_parse, schema).write.parquet(parsed)
    pages = spark.read.schema(schema).parquet(parsed)

    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    held = pages.where(F.size("keys") > 0).select("page_id", host.alias("host"), "page", F.explode("keys").alias("key")).where("host IS NOT NULL")
    pages_with = held.select("host", "key", "page").distinct().groupBy("host", "key").count()
    often = pages_with.where(F.col("count") >= TEMPLATE_PAGES)
    hosts = pages.select(host.alias("host"), "page").distinct().groupBy("host").agg(F.count("*").alias("host_pages"))
    recurring = often.join(hosts, "host").where(F.col("count") >= TEMPLATE_SHARE * F.col("host_pages")).select("host", "key")
    templates = held.join(recurring, ["host", "key"]).groupBy("page_id").agg(F.collect_set("key").alias("template"))
    pages = pages.join(broadcast_if_small(templates.checkpoint(), TEMPLATE_ROWS), "page_id", "left")
    own = F.filter("parts", lambda part: ~F.coalesce(F.arrays_overlap(part["keys"], "template"), F.lit(False)))
    left = F.when(F.col("marked") & (2 * _n_chars(own) < _n_chars(F.col("parts"))), F.col("parts")).otherwise(own)
    return pages.select("page_id", "url", F.array_join(F.transform(left, lambda part: part["text"]), " ").alias("text"))


def _n_chars(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0).cast("long"), lambda n, part: n + F.length(part["text"]))
