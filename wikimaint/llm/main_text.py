"""Main text of web pages by line-block distribution.

Markup is stripped to one line for each block element. The lengths of the lines
outside links are summed over a sliding window; the main text goes from the first
point where these sums surge to the last from where they dive, with every line
between, links included. Short lines at either end belong to it if they stand in
the same part of the page as the long ones, or are their headings. Parts that markup
declares to be menus, headers, footers and the like are left out. Where it declares
an article, all of that is the main text and nothing else. The name of a class or id
alone never leaves out the article or most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikimaint.llm.text import arrow_map, load

WINDOW = 3
# Characters of a window at which text surges, if the fullest one has several times as many.
SURGE, FULLEST_SHARE = 120, 3

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|itemprop)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
_WORD = re.compile(r"[a-z0-9]+")

# Elements whose content is never text.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "object", "svg", "head"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "disqus", "footer",
    "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "promotion", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
} | FURNITURE
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that divide a page into parts.
PARTS = {"article", "center", "div", "main", "section", "table", "td"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _declares(name: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element is page furniture, whether its class or id names it so,
    and whether it is an article."""
    furniture, named, article = name in FURNITURE, False, name in ("article", "main")
    if attributes and name not in ("html", "body"):
        for m in _ATTRIBUTE.finditer(attributes):
            kind, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
            if kind == "hidden":
                furniture = True
            elif kind == "itemprop":
                article |= value == "articlebody"
            else:
                article |= kind == "role" and value in ("main", "article")
                if not FURNITURE_WORDS.isdisjoint(_WORD.findall(value)):
                    furniture |= kind == "role"
                    named |= kind != "role"
    return furniture, named, article and not furniture


def _tags(page: str) -> Iterator[tuple[str, int, str, bool, str]]:
    """``(text before it, position, name, closing, attributes)`` of each tag, without
    elements that never hold text; comments and the end of the page have no name."""
    at = 0
    while m := _TAG.search(page, at):
        text, at = page[at:m.start()], m.end()
        name, closing = (m[2] or "").lower(), bool(m[1])
        if name in RAW and not closing:
            if not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(page, at)
                # A head may be left open; only its own elements are skipped then.
                at = end.end() if end else at if name == "head" else len(page)
            name = ""
        yield text, m.start(), name, closing, m[3] or ""
    yield page[at:], len(page), "", False, ""


def _ended(name: str, closing: bool) -> tuple[str, ...]:
    """Names of open elements that a tag of another name ends."""
    if closing and name in ("body", "html"):
        return ("*",)
    return ("p",) * (name in BLOCKS and name != "p") + ("li",) * (closing and name in ("ul", "ol"))


def kept_elements(page: str) -> set[int]:
    """Where elements start that a class or id names like furniture, but that hold
    the page's article or more than half of its text.

    The article is the longest one that is not named so itself; failing that, the
    longest outside all elements named so.
    """
    size = hidden = around = 0
    # Per name, the open elements: start, text before, furniture, named so, article, inside one named so.
    opened: dict[str, list[tuple]] = defaultdict(list)
    spans: list[tuple] = []

    def close(name: str) -> None:
        nonlocal hidden, around
        start, before, furniture, named, article, inside = opened[name].pop()
        hidden -= furniture
        around -= named
        if (named or article) and not hidden:
            spans.append((start, before, size, named, article, inside))

    for text, start, name, closing, attributes in _tags(page):
        if not hidden:
            size += len(text.strip())
        if not name:
            continue
        for other in _ended(name, closing):
            for each in list(opened) if other == "*" else [other]:
                while opened[each]:
                    close(each)
        if opened[name] and (closing or name in ("p", "li")):
            close(name)
        if not closing and name not in VOID:
            furniture, named, article = _declares(name, attributes)
            opened[name].append((start, size, furniture, named, article, around > 0))
            hidden += furniture
            around += named
    for name in list(opened):
        while opened[name]:
            close(name)
    articles = [s for s in spans if s[4] and s[2] > s[1]]
    own = [s for s in articles if not s[3]] or [s for s in articles if not s[5]]
    first, last = max(own, key=lambda s: s[2] - s[1])[1:3] if own else (-1, size + 1)
    return {start for start, before, after, named, *_ in spans
            if named and (before <= first and last <= after or 2 * (after - before) > size)}


class Lines(NamedTuple):
    """Lines of a page outside its furniture."""
    texts: list[str]
    sizes: np.ndarray      # length of each; none outside a declared article
    plain: np.ndarray      # length outside links
    parts: np.ndarray      # number of the part of the page that it stands in
    headings: np.ndarray   # whether it is a heading
    declared: bool         # whether the page declares an article


def page_lines(page: str) -> Lines:
    lines: list[list[str]] = [[]]
    plain, inside, parts, headings = [0], [False], [0], [False]
    open_parts: list[tuple[str, int]] = [("", 0)]
    links = 0
    open_furniture: list[str] = []   # the furniture element and those of its name inside it
    open_articles = 0
    articles: list[str] = []
    found = False
    kept: set[int] | None = None     # looked up when a class or id first matters

    def add(text: str) -> None:
        if text and not open_furniture:
            lines[-1].append(text)
            if not links:
                plain[-1] += len(text.strip())

    for text, start, name, closing, attributes in _tags(page):
        add(text)
        if not name:
            continue
        ended = False
        if open_furniture:
            first = open_furniture[0]
            if name == first:
                if closing or name in ("p", "li"):
                    open_furniture.pop()
                    ended = closing
                else:
                    open_furniture.append(name)
            elif not {first, "*"}.isdisjoint(_ended(name, closing)):
                open_furniture.clear()
            if open_furniture:
                continue
        if name == "a":
            links = 0 if closing else 1
        if name in PARTS:
            if not closing:
                open_parts.append((name, start + 1))
            elif any(name == other for other, _ in open_parts):
                while open_parts.pop()[0] != name:
                    pass
        if closing and articles and name == articles[-1] and not ended:
            open_articles -= 1
            articles.pop()
        elif not closing and name not in VOID:
            furniture, named, article = _declares(name, attributes)
            if named and not furniture:
                kept = kept_elements(page) if kept is None else kept
                furniture = start not in kept
            if furniture:
                open_furniture.append(name)
            elif article or (articles and name == articles[-1]):
                open_articles += 1
                articles.append(name)
                found = True
        if name in BLOCKS:
            links = 0
            if lines[-1]:
                lines.append([])
                plain.append(0)
                inside.append(False)
                parts.append(0)
                headings.append(False)
            inside[-1], parts[-1] = open_articles > 0, open_parts[-1][1]
            headings[-1] = name in HEADINGS and not closing
        elif name in ("br", "td", "th"):
            add(" ")
    texts = [" ".join(html.unescape("".join(x)).split()) for x in lines]
    sizes = np.array([len(t) for t in texts])
    if found:
        sizes = sizes * np.array(inside)
    return Lines(texts, sizes, np.minimum(np.array(plain), sizes), np.array(parts), np.array(headings), found)


def surge_and_dive(sizes: np.ndarray) -> tuple[int, int]:
    """The lines from where window sums of ``sizes`` first surge to where they last dive."""
    sums = np.convolve(sizes, np.ones(WINDOW))
    least = min(SURGE, sums.max() / FULLEST_SHARE)
    if least == 0:
        return 0, 0
    # Of a line and those before it, and of a line and those after it.
    first = int(np.argmax(sums[:len(sizes)] >= least))
    last = int(np.flatnonzero(sums[WINDOW - 1:] >= least)[-1])
    # Lines that had their part in a sum reached only together belong to it.
    while first and sizes[first - 1] * WINDOW >= least:
        first -= 1
    while last + 1 < len(sizes) and sizes[last + 1] * WINDOW >= least:
        last += 1
    return first, last + 1


def main_text(page: str | None) -> str:
    """The main text of one page, blocks separated by an empty line."""
    lines = page_lines(page or "")
    some = np.flatnonzero(lines.sizes)
    texts, plain = [lines.texts[i] for i in some], lines.plain[some]
    if not lines.declared and len(some):
        first, last = surge_and_dive(plain)
        parts, headings = lines.parts[some], lines.headings[some]
        # The parts of the page that the text surges in are whole.
        full = np.unique(parts[first:last][plain[first:last] * FULLEST_SHARE >= plain.max(initial=0)])
        same = np.flatnonzero(np.isin(parts, full))
        if last and len(same):
            first, last = min(first, int(same[0])), max(last, int(same[-1]) + 1)
        while first and headings[first - 1]:
            first -= 1
        texts = texts[first:last]
    return "\n\n".join(texts)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url,
    html``; other columns are ignored). Null or empty pages have empty text."""
    kind = pages.schema["page_id"].dataType.simpleString()

    def extract(batch: pa.RecordBatch):
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [main_text(h.as_py()) for h in part.column("html")]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return arrow_map(pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")),
                     f"page_id {kind}, url string, text string, n_chars long", extract)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(load(spark, location, "pages"))
