"""The main text of web pages, without the template of their site.

A site repeats parts of its pages: menus, notices, boxes between paragraphs. Each block element's
subtree is hashed, Spark counts in how many different pages of a host a subtree occurs, and subtrees
that many pages have are deleted. Where a page itself says what is what (a nav or footer element, an
advert class, an article), that counts too: such parts change from page to page, or a host has too few
pages. Paragraphs of a declared article are never deleted for being repeated: others may quote them.
Nor is what surrounds an article, and pages that publish the same article again count once for the
subtrees inside it.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelindex.llm.stored import read_table
from panelindex.llm.words import map_texts

#: A subtree belongs to the template if so many different pages of the host have it, and this share.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.02

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|<[a-z/!?][^<>]*\Z",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th tr dd dt figcaption caption".split())
_CONTENT = frozenset(("article", "main"))
#: Elements and names of classes, ids and roles that aren't main text.
_OTHER = frozenset("nav aside footer form dialog menu head search".split())
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notification alert popup modal overlay "
    "newsletter subscribe subscription paywall sidebar aside complementary menu nav navbar navigation breadcrumb breadcrumbs pagination footer contentinfo "
    "masthead comment comments commentlist disqus replies related recommended share sharing social login signup search toolbar".split()
)


class _Element:
    __slots__ = ("tag", "start", "other", "article", "around", "said", "hash")

    def __init__(self, tag: str, start: int, other: bool, article: _Element | None):
        self.tag, self.start, self.other = tag, start, other
        self.article = self if tag in _CONTENT else article  # the closest declared one
        self.around = False  # whether a declared article lies inside
        self.said = xxhash.xxh64() if tag in _CONTENT else None  # the text of a declared article
        self.hash = 0


class Blocks(NamedTuple):
    main: list[tuple[str, list[int]]]  # the blocks of main text, each with the hashes of the subtrees around it
    subtrees: set[tuple[int, int | None]]  # all hashes, each with that of the text of the article around it
    article: int | None  # the hash of the main text, if an article declares it


def blocks_of(page: str) -> Blocks:
    """The page's blocks of main text and its subtrees.

    Subtrees around an article and those of prose inside one have no hash, as they aren't deleted.
    """
    open_elements: list[_Element] = []
    closed: list[_Element] = []
    found: list[tuple[str, list[_Element]]] = []
    text: list[str] = []

    def end_block() -> None:
        if text:
            said = " ".join(unescape("".join(text)).split())
            if said and not (open_elements and open_elements[-1].other):
                found.append((said, open_elements.copy()))
            text.clear()

    def close(depth: int, end: int) -> None:
        for e in open_elements[depth:]:
            if e.tag not in ("html", "body") and not e.around and not (e.article and (e.tag in _PROSE or e.tag in _CONTENT)):
                e.hash = xxhash.xxh64_intdigest(page[e.start : end].rstrip()) >> 1
                closed.append(e)
        del open_elements[depth:]

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in _BLOCKS:
            continue
        end_block()
        if m["end"]:
            depth = next((k for k in range(len(open_elements) - 1, -1, -1) if open_elements[k].tag == tag), None)
            if depth is not None:
                close(depth, m.end())
            continue
        if open_elements and open_elements[-1].tag == "p" or tag in ("li", "tr", "td", "dd", "dt") and open_elements and open_elements[-1].tag == tag:
            close(len(open_elements) - 1, m.start())
        if tag == "hr":
            continue
        above = open_elements[-1] if open_elements else None
        article = above and above.article
        other = bool(above and above.other) or tag in _OTHER or tag == "header" and not article
        if not other and m["attributes"].strip() and tag not in ("html", "body", "article", "main"):
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m["attributes"])).lower()
            other = not _OTHER_NAMES.isdisjoint(re.split(r"[^a-z]+", names))
        if tag in _CONTENT and not other:
            for e in reversed(open_elements):
                if e.around:
                    break
                e.around = True
        open_elements.append(_Element(tag, m.start(), other, article))
    text.append(page[at:])
    end_block()
    close(0, len(page))
    declared = [(said, around) for said, around in found if around and around[-1].article]
    whole = xxhash.xxh64()
    for said, around in declared:
        line = f"{said}\n".encode("utf-8", "replace")
        whole.update(line)
        for e in around:
            if e.said:
                e.said.update(line)
    subtrees = {(e.hash, e.article.said.intdigest() >> 1 if e.article else None) for e in closed}
    main = [(said, [e.hash for e in around if e.hash]) for said, around in declared or found]
    return Blocks(main, subtrees, whole.intdigest() >> 1 if declared else None)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def template_subtrees(pages: DataFrame) -> DataFrame:
    """(host, subtree): the hashes of subtrees that recur across many different pages (url, html) of a host.

    Copies of a page count as one page. Inside an article, so do pages with the same article text.
    """

    def hashes(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        out = {"host": [], "page": [], "article": [], "subtree": []}
        for host, html in zip(rows.column("host").to_pylist(), texts.to_pylist(), strict=True):
            page, blocks = xxhash.xxh64_intdigest(html) >> 1, blocks_of(html)
            for subtree, article in blocks.subtrees | {(0, blocks.article)}:
                out["host"].append(host)
                out["page"].append(page)
                out["article"].append(page if article is None else article)
                out["subtree"].append(subtree)
        return {c: pa.array(x, pa.string() if c == "host" else pa.int64()) for c, x in out.items()}

    found = map_texts(pages.select(host_of(F.col("url")).alias("host"), "html"), "html", hashes, "host string, page long, article long, subtree long")
    counts = found.groupBy("host", "subtree").agg(F.countDistinct("page").alias("pages"), F.countDistinct("article").alias("articles"))
    often = counts.where((F.col("subtree") != 0) & (F.least("pages", "articles") >= TEMPLATE_PAGES))
    hosts = counts.where("subtree = 0").select("host", F.col("pages").alias("all_pages"), F.col("articles").alias("all_articles"))
    share = (F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages")) & (F.col("articles") >= TEMPLATE_SHARE * F.col("all_articles"))
    return often.join(hosts, "host").where(share).select("host", "subtree")


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of `pages` (page_id, url, html).

    The text has the page's blocks in order, two line feeds between them; white space inside a block is one
    space. Null and empty pages, and pages without main text, have an empty text. Pages without a host
    in their url share one. Repeated rows each give a row; other columns are ignored.
    """

    def read(rows: pa.RecordBatch, texts: pa.Array) -> dict:
        blocks = [[{"said": said, "around": around} for said, around in blocks_of(page).main] for page in texts.to_pylist()]
        kind = pa.list_(pa.struct([("said", pa.string()), ("around", pa.list_(pa.int64()))]))
        return {c: rows.column(c) for c in ("page_id", "url", "host", "row")} | {"blocks": pa.array(blocks, kind)}

    columns = ["page_id", "url", host_of(F.col("url")).alias("host"), F.xxhash64("page_id", "url", "html").alias("row"), "html"]
    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = map_texts(pages.select(*columns), "html", read, f"page_id {kind}, url string, host string, row long, blocks array<struct<said string, around array<long>>>")
    around = parsed.select("host", "row", F.explode(F.array_distinct(F.flatten("blocks.around"))).alias("subtree"))
    deleted = around.join(template_subtrees(pages), ["host", "subtree"]).groupBy("row").agg(F.collect_set("subtree").alias("deleted"))
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["around"], F.col("deleted")), F.lit(False)))
    return parsed.join(deleted, "row", "left").select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["said"]), "\n\n").alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    return main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
