"""Main text of web pages by composite text density.

Every block element gets a density: its characters per block tag, lowered by the share of
characters that are link text. An element's density sum adds its children's densities and
its own direct text. The element with the largest sum holds the article; it is widened to
its parent while a sibling is at least as dense as the page body.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.batches import map_rows, read

# A comment, an element whose content is not text, a declaration, or a tag with its attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that hold no article text.
DROPPED = frozenset("nav header footer aside form button select menu dialog".split())
# Names in a class, id or role that mark page furniture, and words that may stand beside them in a
# name: `site-footer` is furniture, `share-price` is not.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disclaimer footer header menu nav navbar navigation newsletter "
    "notice notices popup promo related share sharing sidebar social sponsor sponsored "
    "subscribe widget complementary contentinfo search".split())
BESIDE = frozenset("site page main global top bottom left right box bar block area wrapper container section list "
                   "item inner outer text content image".split())
EMPTY = frozenset("img input wbr source link meta embed area col param track base".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()) | DROPPED
# Elements that hold text of the article even where they are short.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
# An opening tag here closes an open element of the same set, up to the nearest container.
SIBLINGS = {name: group for group in (
    frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["td", "th"]), frozenset(["tr"]))
    for name in group}


class Node:
    __slots__ = ("name", "parent", "children", "own", "chars", "links", "tags", "start", "end",
                 "dropped", "density", "total")

    def __init__(self, name: str, parent: Node | None, start: int, dropped: bool):
        self.name, self.parent, self.start, self.dropped = name, parent, start, dropped
        self.children: list[Node] = []
        self.own = self.chars = self.links = self.end = 0
        self.tags = 1
        self.density = self.total = 0.0


def furniture(attributes: str) -> bool:
    """Whether a whole name among the attributes marks page furniture."""
    for match in NAMES.findall(attributes):
        for name in "".join(match).lower().split():
            words = {word for word in re.split(r"[^a-z]+", name) if word}
            if words & FURNITURE and words <= FURNITURE | BESIDE:
                return True
    return False


def parse(page: str) -> tuple[Node, list[str]]:
    """The tree of block elements, and the page's text blocks in order; each node knows the
    range of blocks below it. Text of dropped elements is left out of both."""
    node = root = Node("body", None, 0, False)
    blocks: list[str] = []
    words: list[str] = []
    link, at = 0, 0
    hidden, depth = "", 0  # an inline element that is furniture, and how deep inside it we are

    def close_block() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            blocks.append(text)

    def add(text: str) -> None:
        if text and not node.dropped and not hidden:
            text = html.unescape(text)
            words.append(text)
            n = len(text) if not text.isspace() else 0
            node.own += n
            if link:
                node.links += n

    def close(target: Node) -> Node:
        close_block()
        current = node
        while True:
            current.end = len(blocks)
            if current is target:
                return current.parent or current
            current = current.parent

    for match in MARKUP.finditer(page):
        add(page[at:match.start()])
        at = match.end()
        name = (match[3] or match[6] or "").lower()
        if not name:
            continue
        closing, attributes = (match[2] or match[5]), match[4] or match[7] or ""
        if hidden and name not in BLOCKS:
            if name == hidden:
                depth += -1 if closing else 1
                hidden = hidden if depth else ""
        elif name == "br":
            words.append(" ")
        elif name not in BLOCKS and name not in EMPTY and not closing and furniture(attributes):
            hidden, depth = name, 1
        elif name == "a":
            link = 0 if closing else 1
        elif name not in BLOCKS or name in ("body", "html"):
            continue  # inline text belongs to its block
        elif closing:
            hidden = ""  # an inline element ends with its block at the latest
            target = node
            while target is not root and target.name != name:
                target = target.parent
            if target is not root:
                node = close(target)
            else:
                close_block()
        else:
            link, hidden = 0, ""
            if node.name == "p" or node.name[0] == "h" and node.name[1:].isdigit():
                node = close(node)
            elif name in SIBLINGS and node.name in SIBLINGS[name]:
                node = close(node)
            close_block()
            if name == "hr":
                continue
            # The header of an article holds its heading.
            heading = name == "header" and any(x.name in ("article", "main") for x in ancestors(node))
            child = Node(name, node, len(blocks),
                         node.dropped or name in DROPPED and not heading or furniture(attributes))
            node.children.append(child)
            node = child
    add(page[at:])
    close(root)
    return root, blocks


def measure(root: Node) -> list[Node]:
    """Set densities bottom-up; nodes in page order."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if not node.dropped:
            order.append(node)
            stack.extend(reversed(node.children))
    for node in reversed(order):
        node.chars += node.own
        plain = node.chars - node.links
        # Link text lowers the density more than in proportion.
        node.density = plain / node.tags * (plain / node.chars) if node.chars else 0.0
        node.total += node.own
        if node.parent:
            node.parent.chars += node.chars
            node.parent.links += node.links
            node.parent.tags += node.tags
            node.parent.total += node.density
    return order


def main_text(page: str | None) -> str:
    """The article's blocks joined by blank lines; empty for a page without text."""
    if not page:
        return ""
    root, blocks = parse(page)
    order = measure(root)
    best = max(order, key=lambda node: node.total)
    threshold = root.density
    while best.parent and best.parent is not root and (
            best.parent.name in ("article", "main")
            or any(x is not best and not x.dropped and x.density >= threshold
                   for x in best.parent.children)):
        best = best.parent
    holder = next((x for x in ancestors(best) if x.name == "article"), best)
    skipped = []
    if holder is root:  # text without an element of its own; lists of links are no part of it
        skipped = [x for x in root.children if x.chars <= 2 * x.links]
    chosen = [holder]
    if holder.parent is root and holder.name not in ("article", "main"):
        chosen = [x for x in root.children if x is holder or not x.dropped and (
            x.density >= max(threshold, 1.0) or x.name in PROSE and 2 * x.links < x.chars)]
    left_out = {i for node in skipped for i in range(node.start, node.end)}
    return "\n\n".join(blocks[i] for node in chosen for i in range(node.start, node.end) if i not in left_out)


def ancestors(node: Node | None):
    while node:
        yield node
        node = node.parent


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add `text` and `n_chars` to `page_id` and `url` of every page. A null or empty page
    has an empty text; repeated pages give repeated rows; other columns are left out."""
    def make():
        def work(ids, urls, sources):
            for page_id, url, source in zip(ids, urls, sources):
                text = main_text(source)
                yield page_id, url, text, len(text)
        return work

    return map_rows(pages.select("page_id", "url", html_column), make,
                    {"page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"})


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read(spark, data_dir, "pages"))
