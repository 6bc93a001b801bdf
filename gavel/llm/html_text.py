"""Extracts the main text of web pages by composite text density.

Every node's density is its characters per tag, lowered by the share of its
text that is links. The node whose children's densities sum highest is the
main text. The smallest density between it and the body is the threshold at
which other parts of the page beside that path belong to it too.

Parts that say what they are (menus, footers, forms, adverts, comments, by tag,
class, id or role) are left out first, unless they hold the article or, on a page
without one, most of the text outside links: then the name describes a layout or
a topic. Each block becomes one line of text;
blocks are joined by an empty line. A null or empty page has an empty text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>|<[!?][^>]*>",
    re.I | re.S,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
INLINE_OR_P = INLINE | {"p"}
#: Elements that end when one of the listed ones begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ASIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
#: Elements that never hold an article.
CONTROL_TAGS = frozenset("button select head".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement banner sidebar menu nav navigation navbar footer comment comments "
                        "cookie cookies notice promo sponsored share social related newsletter popup breadcrumb "
                        "breadcrumbs advertising adverts replies disqus contentinfo complementary".split())
#: As names, these are aside only outside an article, as the element header is.
HEADER_NAMES = frozenset("header masthead topbar".split())
#: Words that may stand beside those in one name, as in site-footer; others change what it says, as in no-sidebar.
PLACE_WORDS = frozenset("site page main global top bottom left right primary secondary inner outer list item items section box "
                        "reader readers user users visitor bar block container wrapper wrap widget area links buttons icons slot unit".split())


class Node:
    __slots__ = ("tag", "parent", "children", "linked", "in_article", "aside", "plain", "hidden", "chars", "link_chars", "tags", "links", "density")

    def __init__(self, tag: str, parent: Node | None):
        self.tag, self.parent, self.children = tag, parent, []
        self.linked = tag == "a" or parent is not None and parent.linked
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        self.aside = self.hidden = False
        self.plain = 0  # characters outside links and controls
        self.chars = self.link_chars = self.tags = self.links = 0
        self.density = 0.0


def says_aside(attributes: str, in_article: bool) -> bool:
    """Whether a class name, the id or the role of an element names an aside part."""
    asides = ASIDE_NAMES if in_article else ASIDE_NAMES | HEADER_NAMES
    for name in " ".join(m.strip("\"'") for m in NAMES.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", name))
        if words & asides and words <= asides | PLACE_WORDS:
            return True
    return False


def hide_asides(root: Node, blocks: list[list[tuple[Node, str]]]) -> None:
    """Marks the aside parts with all they hold, and takes them out of the tree."""
    nodes, inside = [root], set()
    for node in nodes:
        nodes.extend(node.children)
        node.hidden = node.tag in CONTROL_TAGS or node is not root and node.parent.hidden
        if node.aside or id(node.parent) in inside:
            inside.add(id(node))
    outside = 0
    for block in blocks:
        for node, text in block:
            if not node.hidden:
                node.plain += len(text.strip())
                outside += len(text.strip()) * (id(node) not in inside)
    for node in reversed(nodes[1:]):
        if node.tag != "a":
            node.parent.plain += node.plain
    articles = [n for n in nodes if n.tag in ("article", "main") and n.plain]
    largest = max((n.plain for n in articles), default=0)
    articles = [n for n in articles if 2 * n.plain > largest and (id(n) not in inside or n.plain > outside)]
    holders: set[int] = set()
    for node in articles:
        while node is not None and id(node) not in holders:
            holders.add(id(node))
            node = node.parent
    for node in nodes[1:]:
        needed = id(node) in holders if articles else 2 * node.plain > root.plain
        node.hidden |= node.parent.hidden or node.aside and not needed
    for node in nodes:
        node.children = [c for c in node.children if not c.hidden]


def parse(html: str) -> tuple[Node, list[tuple[Node, list[tuple[Node, str]]]]]:
    """The page's tree without its aside parts, and its blocks: each a list of (node, text)."""
    root = at = Node("body", None)
    blocks: list[list[tuple[Node, str]]] = [[]]
    end = 0
    opened: Counter[str] = Counter()  # elements around the current place, so that nothing is searched in vain

    def text(part: str) -> None:
        if part:
            blocks[-1].append((at, unescape(part)))

    def close(tags: Container[str], through: Container[str] | None = None) -> None:
        """Ends the nearest element of ``tags``, if only those of ``through`` (default: any) stand between."""
        nonlocal at
        node = at
        while node is not root and node.tag not in tags and (through is None or node.tag in through):
            node = node.parent
        if node is not root and node.tag in tags:
            while at is not node.parent:
                opened[at.tag] -= 1
                at = at.parent

    for token in TOKEN.finditer(html):
        text(html[end:token.start()])
        end = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag or tag in ("html", "body"):
            continue
        if tag not in INLINE:
            if tag == "br":
                text(" ")
                continue
            blocks.append([])
        if closing:
            if opened[tag]:
                close((tag,))
        elif tag not in VOID:
            stops = ENDS.get(tag, ()) or (() if tag in INLINE else ("p",))
            if any(opened[s] for s in stops):
                close(stops, INLINE_OR_P)
            at = Node(tag, at)
            opened[tag] += 1
            at.parent.children.append(at)
            site_header = tag == "header" and not at.in_article
            at.aside = tag in ASIDE_TAGS or site_header or says_aside(attributes, at.in_article)
    text(html[end:])
    hide_asides(root, blocks)
    return root, [[(n, t) for n, t in block if not n.hidden] for block in blocks]


def above(node: Node | None):
    while node is not None:
        yield node
        node = node.parent


def measure(root: Node, blocks: list[list[tuple[Node, str]]]) -> list[Node]:
    """All nodes, parents first, with their composite densities."""
    for block in blocks:
        for node, text in block:
            size = len(text.strip())
            node.chars += size
            node.link_chars += size * node.linked
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    for node in reversed(nodes):
        for child in node.children:
            node.chars += child.chars
            node.link_chars += child.link_chars
            node.tags += child.tags + 1
            node.links += child.links + (child.tag == "a")
    page_share = root.link_chars / max(1, root.chars)
    for node in nodes:
        chars, linked = node.chars, max(1, node.link_chars)
        if chars:
            plain = max(1, chars - node.link_chars)
            base = math.log(chars / plain * node.link_chars + page_share * chars + math.e)
            odds = chars / linked * max(1, node.tags) / max(1, node.links)
            node.density = chars / max(1, node.tags) * math.log(max(odds, 1.0) + 1e-9) / base
    return nodes


def main_text(html: str | None) -> str:
    root, blocks = parse(html or "")
    nodes = measure(root, blocks)
    best = max(nodes, key=lambda n: sum(c.density for c in n.children))
    path = list(above(best))
    threshold = min(n.density for n in path)
    on_path = {id(n) for n in path}
    chosen = {id(best)}
    for node in path[1:]:
        chosen.update(id(c) for c in node.children if c.density >= threshold and id(c) not in on_path)
    for node in nodes:  # parents first
        if id(node.parent) in chosen:
            chosen.add(id(node))
    texts = []
    for block in blocks:
        kept = [t for n, t in block if id(n) in on_path or id(n) in chosen]
        texts.append(" ".join("".join(kept).split()))
    return "\n\n".join(filter(None, texts))


def main_text_column(html: str | Column) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, location, "pages")
    return pages.select("page_id", "url", main_text_column("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
