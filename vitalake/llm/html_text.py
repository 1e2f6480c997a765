"""Main text of web pages, found by scoring the tree of blocks.

Each paragraph earns points for its length and its commas and passes them on to
the elements around it, less at each level.  An element's points count less the
more of its text is links.  The best element and the siblings around it are
the article, or all of the ``<article>`` or ``<main>`` that they lie in; only
siblings that are mostly links stay out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never part of the article.
UNWANTED_TAGS = frozenset((
    "head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "noscript", "template", "iframe", "object",
    "button", "select", "svg", "canvas", "audio", "video"))
UNWANTED_ROLES = frozenset((
    "navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar", "toolbar"))
# Words in the class or id of such elements.
UNWANTED_WORDS = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
    "promotion", "sidebar", "comment", "comments", "disqus", "respond", "notice", "notices", "cookie", "cookies",
    "consent", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "header", "masthead",
    "share", "sharing", "social", "related", "recommended", "newsletter", "subscribe", "signup", "login", "popup",
    "modal", "overlay", "widget", "toolbar", "pagination", "pager", "alert"))
# Words that only say where or how such an element stands, as in "site-header".
STRUCTURE = frozenset((
    "area", "bar", "block", "body", "bottom", "box", "btn", "button", "buttons", "column", "container", "content", "desktop",
    "global", "group", "icons", "inner", "items", "layout", "left", "links", "list", "main", "mobile", "outer", "page",
    "panel", "posts", "primary", "right", "row", "secondary", "section", "site", "slot", "thread", "top", "unit", "wrap",
    "wrapper")) | UNWANTED_WORDS
# A class such as "has-sidebar" describes what surrounds the element.
DESCRIBING = frozenset(("has", "with", "no", "without", "is", "show", "hide"))
NEVER_UNWANTED = frozenset(("html", "body", "main", "article"))

BLOCKS = frozenset((
    "html", "body", "main", "article", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl",
    "dt", "dd", "pre", "blockquote", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "figure",
    "figcaption", "address", "details", "summary", "fieldset", "center")) | UNWANTED_TAGS
PARAGRAPHS = frozenset(("p", "pre", "td", "li", "dd", "dt", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote"))
# An opening tag that ends an open element of these kinds.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
          "tr": ("tr", "td", "th")}
# Where the search for such an open element stops.
SCOPES = frozenset(("ul", "ol", "dl", "table"))

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title|xmp)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:=\s*(?:"[^"]*"|'[^']*')|[^>=]+|=)*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""", re.X | re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

LEVELS = 4
MOSTLY_LINKS = 0.5


@dataclass
class Element:
    tag: str
    parent: int
    unwanted: bool
    doubtful: bool = False
    points: float = 0.0
    letters: int = 0
    linked: int = 0
    pieces: list[str] = field(default_factory=list)


def _unwanted(tag: str, rest: str) -> bool | None:
    """Whether an element is no part of an article; None if its links must tell."""
    if tag in UNWANTED_TAGS:
        return True
    if not rest or tag in NEVER_UNWANTED:
        return False
    found: bool | None = False
    for name, value in ATTRIBUTE.findall(rest):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "role" and value.lower() in UNWANTED_ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
        if name in ("class", "id"):
            for one in value.split():
                words = [w.lower() for w in WORD.findall(one)]
                if words and words[0] not in DESCRIBING and not UNWANTED_WORDS.isdisjoint(words):
                    if STRUCTURE.issuperset(words):
                        return True
                    found = None
    return found


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The tree of block elements, and the text blocks in page order with their element."""
    tree, blocks = [Element("", -1, False)], []
    now, links, text, linked = 0, 0, [], 0

    def close_block() -> None:
        nonlocal linked
        if text:
            words = " ".join("".join(text).split())
            text.clear()
            if words and not tree[now].unwanted:
                blocks.append((now, words))
                tree[now].letters += len(words)
                tree[now].linked += min(linked, len(words))
        linked = 0

    def say(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece)
            text.append(piece)
            if links:
                linked += len(piece.strip())

    at = 0
    for token in TOKEN.finditer(page):
        say(page[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if token["end"] else 1
        elif tag in ("br", "hr"):
            text.append(" ")
        elif tag in BLOCKS:
            close_block()
            if token["end"]:
                up = now
                while up and tree[up].tag != tag:
                    up = tree[up].parent
                if up:
                    now = tree[up].parent
                continue
            if tree[now].tag == "p":
                now = tree[now].parent
            up = now
            while up and tag in CLOSES and tree[up].tag not in SCOPES:
                if tree[up].tag in CLOSES[tag]:
                    now = tree[up].parent
                up = tree[up].parent
            if not token["rest"].endswith("/"):
                judged = _unwanted(tag, token["rest"])
                tree.append(Element(tag, now, tree[now].unwanted or judged is True, judged is None))
                now = len(tree) - 1
    say(page[at:])
    close_block()
    return tree, blocks


def main_text(page: str | None) -> str:
    """The article of a page as one line; empty if the page has none."""
    if not page:
        return ""
    tree, blocks = parse(page)
    if not blocks:
        return ""
    letters, linked = [e.letters for e in tree], [e.linked for e in tree]
    for k in range(len(tree) - 1, 0, -1):
        letters[tree[k].parent] += letters[k]
        linked[tree[k].parent] += linked[k]
    links = [b / a if a else 0.0 for a, b in zip(letters, linked)]
    dropped = [False] * len(tree)
    for k, one in enumerate(tree):
        dropped[k] = one.doubtful and links[k] > MOSTLY_LINKS or k > 0 and dropped[one.parent]
    blocks = [(at, words) for at, words in blocks if not dropped[at]]
    if not blocks:
        return ""
    for at, words in blocks:
        points = 1 + words.count(",") + min(len(words) / 100, 3)
        up = tree[at].parent if tree[at].tag in PARAGRAPHS else at
        for level in range(LEVELS):
            if up < 0:
                break
            tree[up].points += points / (1, 2, 6, 12)[level]
            up = tree[up].parent
    best = max(range(len(tree)), key=lambda k: (tree[k].points * (1 - links[k]), -k))
    around = best
    while around > 0 and tree[around].tag not in ("article", "main"):
        around = tree[around].parent
    whole = around if around > 0 else max(tree[best].parent, 0)
    inside = [False] * len(tree)
    for k, one in enumerate(tree):
        beside = one.parent == whole and k != best and whole != around and links[k] > MOSTLY_LINKS
        inside[k] = k == whole or k > 0 and inside[one.parent] and not beside
    return " ".join(words for at, words in blocks if inside[at])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Character references are decoded, white space becomes one blank, blocks
    are joined by one blank.  Null and empty pages, and pages without an
    article, give an empty text; a page that breaks off is read as far as it
    goes.
    """
    chosen = pages.select("page_id", "url", "html")
    kinds = {f.name: f.dataType.simpleString() for f in chosen.schema}
    return chosen.mapInArrow(_extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string").withColumn(
        "n_chars", F.length("text").cast("long"))
