"""Main text of web pages, with site templates removed.

Every container element of a page (a navigation bar, a notice, a footer) is
hashed with all that it holds.  Spark counts on how many pages of a host each
subtree occurs; one that recurs on many of them belongs to the site, not to the
page, and is deleted.  What elements say about themselves by tag, role, class
or id removes the furniture that changes from page to page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.common import join_measured, materialize, read_table, shared_folder

#: A subtree is a template if so many pages of a host, and so large a share, have it.
MIN_PAGES = 10
MIN_SHARE = 0.05

#: Elements whose content is not text, and elements that never hold main text.
OPAQUE = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "object", "math"}
FURNITURE = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "fieldset", "label"}
ARTICLE = {"article", "main"}
CONTAINERS = FURNITURE | ARTICLE | {"header", "div", "section", "ul", "ol", "table", "figure", "details", "dl"}
#: Elements that begin or end a block of text.
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "blockquote", "pre", "hr", "address",
                       "figcaption", "caption", "body", "html", "head", "summary"}
SPACES = {"br", "td", "th"}
#: Blocks that hold nothing to label, and those that end where the next of their kind begins.
UNTRACKED = {"hr", "body", "html", "head"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
LISTS = {"ul", "ol", "menu", "dl", "table"}

#: Words that mark furniture in a class, id or role; those of comments also mark
#: articles, those of headers only what is outside of articles.
LABELS = set("""ad ads advert adverts advertisement advertisements advertising banner sponsor sponsored promo promotion cookie
    cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup login search share sharing social
    sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager related recommended widget toolbar footer
    copyright complementary contentinfo""".split())
COMMENTS = set("comment comments commentlist replies respond disqus discussion".split())
SITE_HEADER = {"header", "masthead", "topbar"}
#: Words that may stand beside these without making a name mean something else.
PLACES = set("""area bar block body bottom box button buttons column container content fixed form global group holder icons inline
    inner item items left link links list main message module outer page panel policy post posts primary region right row
    secondary section site slot sticky text thread top unit wrap wrapper""".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TAG = re.compile(r"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)", re.IGNORECASE)
QUOTED_REST = re.compile(r"""(?:[^'">]++|"[^"]*+"|'[^']*+')*+>""")

PARSED = "struct<blocks: array<string>, subtrees: array<struct<digest: bigint, first: int, last: int>>>"
_SUBTREE = pa.struct([("digest", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def markup(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start and end of every piece of markup, its tag (empty for comments and
    elements without text), whether it is an end tag, and its attributes.

    Each character is passed a fixed number of times, however broken the page is:
    if the quotes of one tag are left open, those of later tags aren't read as quotes.
    """
    last, quotes, at = page.rfind(">"), True, page.find("<")
    while at >= 0:
        tag, is_end, attributes = "", False, ""
        if page.startswith("<!--", at):
            stop = page.find("-->", at + 4)
            stop = stop + 3 if stop >= 0 else len(page)
        elif at > last:
            at = page.find("<!--", at)
            continue
        elif page[at + 1] in "!?":
            stop = page.index(">", at) + 1
        elif found := TAG.match(page, at):
            rest = QUOTED_REST.match(page, found.end()) if quotes else None
            quotes = rest is not None
            stop = rest.end() if rest else page.index(">", found.end()) + 1
            tag, is_end, attributes = found["tag"].lower(), bool(found["end"]), page[found.end():stop]
            if tag in OPAQUE and not is_end:
                if not (tag in ("svg", "math") and attributes.endswith("/>")):
                    closing = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, stop)
                    stop = closing.end() if closing else len(page)
                tag = ""
        else:
            at = page.find("<", at + 1)
            continue
        yield at, stop, tag, is_end, attributes
        at = page.find("<", stop)


class _Element:
    def __init__(self, tag: str, first: int, dropped: bool, in_article: bool):
        self.tag, self.first, self.dropped, self.in_article, self.content = tag, first, dropped, in_article, xxhash.xxh64()


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's tag says so, or a whole name in its class, id or role."""
    marks = set()
    if "=" in attributes:
        for name in " ".join(x.strip("\"'") for x in NAMED.findall(attributes)).split():
            words = {word.lower() for word in WORDS.findall(name)}
            marks |= words - PLACES if words - PLACES <= LABELS | COMMENTS | SITE_HEADER else set()
    if marks & COMMENTS and tag != "main":
        return True
    if tag in ARTICLE:
        return False
    return tag in FURNITURE or bool(marks & LABELS) or not in_article and (tag == "header" or bool(marks & SITE_HEADER))


def parse_page(page: str | None) -> tuple[list[str], list[tuple[int, int, int]]]:
    """Blocks of main text, and its subtrees: hash, first block and the block after the last.

    If the page marks an article, text outside it is left out.  Missing and
    stray end tags are tolerated: an end tag closes what was left open in its
    element, and the end of the page closes everything.
    """
    page = page or ""
    blocks: list[tuple[str, bool]] = []
    open_: list[_Element] = []
    count: Counter[str] = Counter()
    subtrees: list[tuple[int, int, int]] = []
    text: list[str] = []
    position = 0

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append((joined, bool(open_) and open_[-1].in_article))

    def close() -> None:
        """An element's hash covers its markup and text and the hashes of what it holds."""
        element = open_.pop()
        count[element.tag] -= 1
        if open_:
            open_[-1].content.update(element.content.digest())
        # An article is the page's own content, even if whole pages are copied.
        if element.tag in CONTAINERS - ARTICLE and len(blocks) > element.first:
            subtrees.append((element.content.intdigest() - (1 << 63), element.first, len(blocks)))

    def end_before(tag: str) -> None:
        """Close a paragraph or list item that the start of ``tag`` ends."""
        while open_ and open_[-1].tag == "p":
            close()
        if any(count[x] for x in SIBLINGS.get(tag, ())):
            for i in range(len(open_) - 1, -1, -1):
                if open_[i].tag in SIBLINGS[tag]:
                    while len(open_) > i:
                        close()
                if i >= len(open_) or open_[i].tag in LISTS:
                    return

    for start, stop, tag, is_end, attributes in markup(page):
        if not (open_ and open_[-1].dropped):
            text.append(page[position:start])
        if open_:
            open_[-1].content.update(page[position:start].encode("utf-8", "surrogatepass"))
        position = stop
        if tag in SPACES:
            text.append(" ")
        if tag in BLOCKS:
            flush()
            if not is_end:
                end_before(tag)
                if tag not in UNTRACKED:
                    in_article = tag in ARTICLE or bool(open_) and open_[-1].in_article
                    dropped = bool(open_) and open_[-1].dropped or _is_furniture(tag, attributes, in_article)
                    open_.append(_Element(tag, len(blocks), dropped, in_article))
                    count[tag] += 1
        if open_:
            open_[-1].content.update(page[start:stop].encode("utf-8", "surrogatepass"))
        if tag in BLOCKS and is_end and count[tag]:
            while open_[-1].tag != tag:
                close()
            close()
    if not (open_ and open_[-1].dropped):
        text.append(page[position:])
    if open_:
        open_[-1].content.update(page[position:].encode("utf-8", "surrogatepass"))
    flush()
    while open_:
        close()
    if any(inside for _, inside in blocks):
        place = [0, *accumulate(inside for _, inside in blocks)]
        subtrees = [(digest, place[first], place[last]) for digest, first, last in subtrees if place[last] > place[first]]
        blocks = [block for block in blocks if block[1]]
    return [block for block, _ in blocks], subtrees


def parse_pages(pages: DataFrame, page: str = "html", into: str = "parsed") -> DataFrame:
    """Add each page's blocks and subtree hashes."""
    def parse(pages: pa.Array) -> pa.Array:
        parsed = [parse_page(x.as_py()) for x in pages]
        return pa.StructArray.from_arrays(
            [pa.array([b for b, _ in parsed], pa.list_(pa.string())),
             pa.array([[dict(zip(_SUBTREE.names, x)) for x in s] for _, s in parsed], pa.list_(_SUBTREE))],
            ["blocks", "subtrees"])

    return pages.withColumn(into, F.arrow_udf(parse, PARSED).asNondeterministic()(F.col(page)))


def site_templates(parsed: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Template subtrees by host: (site, templates).

    ``parsed`` has host, page_hash and subtrees.  Copies of a page count once.
    A host has at most (subtrees per page / min_share) templates.
    """
    known = parsed.where("host != ''")
    sizes = known.groupBy("host").agg(F.count_distinct("page_hash").alias("pages"))
    seen = (known.select("host", "page_hash", F.explode(F.array_distinct("subtrees.digest")).alias("subtree")).distinct()
            .groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("on")).where(F.col("on") >= min_pages))
    return (seen.join(sizes, "host").where(F.col("on") >= min_share * F.col("pages"))
            .groupBy(F.col("host").alias("site")).agg(F.collect_list("subtree").alias("templates")))


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Main text of every page (page_id, url, html): (page_id, url, text).

    Blocks come in page order, parted by an empty line.  Null and empty pages
    have an empty text; pages without a host keep whatever templates they have.
    """
    spark = pages.sparkSession
    folder = shared_folder(spark, "page-blocks")
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    (parse_pages(pages.select("page_id", "url", "html", F.xxhash64("html").alias("page_hash"), host.alias("host")))
     .select("page_id", "url", "host", "page_hash", "parsed.*").write.option("compression", "zstd").parquet(folder))
    parsed = spark.read.parquet(folder)
    templates = materialize(site_templates(parsed, min_pages, min_share))
    joined = join_measured(parsed, templates, F.col("host") == F.col("site"), "left")
    cut = F.when(F.arrays_overlap("subtrees.digest", "templates"), F.filter("subtrees", lambda s: F.array_contains("templates", s["digest"])))
    own = F.filter("blocks", lambda _, i: ~F.exists("cut", lambda s: (s["first"] <= i) & (i < s["last"])))
    return joined.withColumn("cut", cut).select("page_id", "url", F.array_join(
        F.when(F.col("cut").isNull(), F.col("blocks")).otherwise(own), "\n\n").alias("text"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
