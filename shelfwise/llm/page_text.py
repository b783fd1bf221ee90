"""Extract the main text of web pages with the help of a style tree for each site.

The pages of one host are merged into a tree of styles: a node stands for all
blocks that lie in the same kinds of elements.  Its importance is the weighted sum of

* presentation: the entropy of the ways in which pages lay the node out, and
* content: one minus the mean entropy of its texts over the pages.  A text that
  every page repeats says nothing about any of them.

Blocks of nodes with low importance are left out.  Elements whose tag, role or
class says that they are navigation, adverts, forms and the like go on any host,
since sites with few pages show no pattern.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import broadcast_if_small, staged

#: Elements that are part of a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph or an open element of their own kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements that hold no main text.
ASIDE_TAGS = frozenset(
    "head title nav header footer aside form button select textarea script style noscript template iframe svg canvas "
    "object dialog menu".split()
)
#: Words of a class, id or role that tell the same.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disclaimer footer header menu modal nav navbar navigation newsletter "
    "notice notices popup promo promotion related replies search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
MAIN_TAGS = frozenset(("article", "main"))
#: Elements around the whole page; their names describe its layout.
PAGE_TAGS = frozenset(("html", "body"))
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

CONTENT_WEIGHT = 0.9
MIN_IMPORTANCE = 0.1
#: Hosts with fewer different pages at a node show no pattern.
MIN_PAGES = 10
MAX_BROADCAST_HOSTS = 100_000
PAGE, TEXT, LAYOUT = 0, 1, 2


@dataclass
class _Element:
    tag: str
    style: str
    aside: bool
    main: bool
    at: int = -1
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A block of text and the style of the elements around it."""

    style: str
    text: str
    main: bool
    layout: str


def _names(attributes: str) -> set[str]:
    values = " ".join(a or b or c for a, b, c in NAMED.findall(attributes))
    return {w.lower() for w in WORD.findall(values)}


def blocks(page: str | None) -> list[Block]:
    """The blocks of text of a page, in order, without those that are no main text by tag or name.

    Names don't count for elements around a main element.  They count for those around an
    article only if there is main text elsewhere: readers' comments are often articles, too.
    """
    page = page or ""
    around: dict[str, set[int]] = {tag: set() for tag in MAIN_TAGS}
    out = _blocks(page, frozenset(), around)
    if around["main"]:
        out = _blocks(page, frozenset(around["main"]), around)
    if around["article"] and not any(b.main for b in out):
        out = _blocks(page, frozenset(around["main"] | around["article"]), around)
    inside = [b for b in out if b.main]
    return inside or out


def _blocks(page: str, wrappers: frozenset[int], around: dict[str, set[int]]) -> list[Block]:
    """All blocks outside of asides; names of the elements that start at ``wrappers`` don't count.

    Where main and article elements lie in asides, the starts of the elements around them are added to ``around``.
    """
    root = _Element("", "", False, False)
    opened, out, line = [root], [], []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            top = opened[-1]
            out.append(Block(top.style, text, top.main, ">".join(top.children)))

    def close(tags: tuple[str, ...], until: tuple[str, ...] = ()) -> None:
        for depth in range(len(opened) - 1, 0, -1):
            if opened[depth].tag in tags:
                del opened[depth:]
                return
            if opened[depth].tag in until:
                return

    at = 0
    for token in TOKEN.finditer(page):
        if not opened[-1].aside:
            line.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br" and not opened[-1].aside:
                line.append(" ")
            names = _names(token[4]) if token[4] and not token[2] and tag not in VOID else ()
            if not ASIDE_WORDS.isdisjoint(names) and token.start() not in wrappers:
                opened.append(_Element(tag, opened[-1].style, True, opened[-1].main, token.start()))
            elif token[2] and opened[-1].tag == tag:
                opened.pop()
            elif not token[2] and opened[-1].tag == tag and opened[-1].aside:
                opened.append(_Element(tag, opened[-1].style, True, opened[-1].main))
            continue
        close_block()
        if token[2]:
            close((tag,))
            continue
        close(("p",), ("article", "section", "div", "td", "th", "li", "button", "aside"))
        if tag in SIBLINGS:
            close(SIBLINGS[tag], ("ul", "ol", "dl", "table", "select"))
        if tag in VOID:
            continue
        names = _names(token[4]) if token[4] else set()
        above = opened[-1]
        name = ".".join([tag, *sorted(names)])
        above.children.append(name)
        named = tag not in PAGE_TAGS and token.start() not in wrappers and not ASIDE_WORDS.isdisjoint(names)
        aside = above.aside or tag in ASIDE_TAGS or named
        main = above.main or tag in MAIN_TAGS or "main" in names
        opened.append(_Element(tag, f"{above.style}>{name}", aside, main, token.start()))
        if aside and tag in MAIN_TAGS:
            around[tag].update(e.at for e in opened)
        if token[4].rstrip().endswith("/") and tag in ("svg", "iframe"):
            opened.pop()
    if not opened[-1].aside:
        line.append(page[at:])
    close_block()
    return out


def _key(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)


def _style_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each page and node: that the page has it, its texts and its layout."""
    for batch in batches:
        rows: set[tuple[str, int, int, int, int]] = set()
        for host, page in zip(batch["host"], batch["html"], strict=True):
            found = blocks(page)
            copy = _key("\n".join(b.text for b in found))  # equal pages count once
            for b in found:
                node = _key(b.style)
                rows |= {(host, node, copy, PAGE, 0), (host, node, copy, TEXT, _key(b.text)), (host, node, copy, LAYOUT, _key(b.layout))}
        yield pd.DataFrame(list(rows), columns=["host", "node", "page", "kind", "value"])


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """Each ``host`` with the ``nodes`` of its style tree that have low importance.

    With m pages at a node, a text on n of them has the entropy log(n) / log(m), and
    layouts on n1, n2, ... pages have the entropy 1 - sum(n log(n)) / (m log(m)).
    """
    seen = pages.mapInPandas(_style_rows, "host string, node long, page long, kind int, value long").distinct()
    counts = seen.groupBy("host", "node", "kind", "value").agg(F.count("*").alias("n"))
    is_text, is_layout = F.col("kind") == TEXT, F.col("kind") == LAYOUT
    nodes = counts.groupBy("host", "node").agg(
        F.max(F.when(F.col("kind") == PAGE, F.col("n"))).alias("m"),
        F.avg(F.when(is_text, F.log("n"))).alias("text"),
        F.sum(F.when(is_layout, F.col("n") * F.log("n"))).alias("layout"),
        F.sum(F.when(is_layout, F.col("n"))).alias("layouts"),
    )
    content = 1 - F.col("text") / F.log("m")
    presentation = (F.log("layouts") - F.col("layout") / F.col("layouts")) / F.log("m")
    importance = CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * presentation
    low = nodes.where(F.col("m") >= MIN_PAGES).where(importance < MIN_IMPORTANCE)
    return low.groupBy("host").agg(F.collect_list("node").alias("nodes"))


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for page, nodes in zip(batch["html"], batch["nodes"], strict=True):
            low = set() if nodes is None else set(nodes)
            texts.append("\n\n".join(b.text for b in blocks(page) if not low or _key(b.style) not in low))
        yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts})


def main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The id, url and main ``text`` of each page, with blocks apart by an empty line.

    Where a page has an article or main element, its text is taken from there.  A null or
    empty page has an empty text; pages without a host in their url share one tree.  Other columns are left out.
    """
    kind = pages.schema[id_column].dataType.simpleString()
    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), r"^[A-Za-z][^:/]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    pages = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host.alias("host")
    )
    low = broadcast_if_small(staged(unimportant_nodes(pages.select("host", "html")), "site-nodes"), MAX_BROADCAST_HOSTS)
    found = pages.join(low, "host", "left").select("id", "url", "html", "nodes")
    found = found.mapInPandas(_texts, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text")
