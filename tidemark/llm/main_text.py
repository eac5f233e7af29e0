"""The main text of web pages by their line-block distribution.

Markup is stripped first: scripts, comments and page furniture go, character references are decoded, and each block of
text becomes a line. Furniture is told by its element (``FURNITURE``), its role, or a word of its class or id
(``FURNITURE_WORDS``). Leaving or entering a container between two lines puts an empty line between them, so text from
another corner of the page stands apart. Links count as empty, and so menus without any mark do too.

The lengths of ``WINDOW`` (3) neighbouring lines are then summed. Where the sum rises from zero the text surges, where it
falls back to zero it dives, and what lies between belongs together. Stretches whose highest sum is at least
``LEAST_PEAK`` (a quarter) of the page's highest are the main text, whole. An ``article`` element is never cut, and if such
elements (or else ``main``) hold at least half of the text, nothing outside them counts.

Defined results: a null, empty or markup-only page has an empty text. Elements that are never closed end with their
parent; an unclosed comment or script runs to the end. Repeated rows each keep a row. Other columns are ignored. An
empty table gives an empty result.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

WINDOW = 3
LEAST_PEAK = 0.25

# A comment, a tag with its attributes, or another declaration. A "<" that starts none of these is text.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^<>]*>?""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'<>]+))?""")
NAME_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Elements whose content is no markup, up to their end tag.
RAW = {name: re.compile(f"</{name}", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "xmp")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr html head body".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
CONTAINERS = frozenset(("article", "center", "div", "main", "section", "td", "th"))
BLOCKS = CONTAINERS | HEADINGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form header hgroup hr li "
    "menu nav ol option p pre select summary table tbody tfoot thead tr ul".split())
FURNITURE = frozenset(
    "aside audio button canvas datalist dialog footer form iframe menu nav noscript object select svg template video".split())
FURNITURE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "notices notification pager pagination popup promo promotion recommended related share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toc toolbar widget widgets".split())
# First words of names that speak of a whole page or text, as in "has-sidebar" and "article-header".
WRAPPER_WORDS = frozenset(("has", "no", "with", "without"))
TEXT_WORDS = frozenset(("article", "content", "entry", "page", "post", "section", "story"))


class Line(NamedTuple):
    text: str
    weight: int
    # Containers left and entered since the line before.
    gap: int
    in_article: bool
    in_main: bool


@lru_cache(maxsize=4096)
def kind_of(name: str, attributes: str) -> str:
    """``furniture``, ``header`` (furniture unless within an article), ``main`` or nothing, for a start tag."""
    found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)}
    role = found.get("role", "").lower()
    if name in ("article", "main") or role == "main":
        return "main"
    if (name in FURNITURE or role in FURNITURE_ROLES or "hidden" in found or found.get("aria-hidden", "").lower() == "true"
            or re.search(r"display\s*:\s*none", found.get("style", ""), re.IGNORECASE)):
        return "furniture"
    kind = "header" if name == "header" else ""
    for own in f"{found.get('class', '')} {found.get('id', '')}".split():
        words = [w.lower() for w in NAME_WORD.findall(own)]
        if not words or words[0] in WRAPPER_WORDS:
            continue
        if not FURNITURE_WORDS.isdisjoint(words):
            return "furniture"
        if "header" in words and words[0] not in TEXT_WORDS:
            kind = "header"
    return kind


class Page:
    """Reads a page's markup into ``lines``."""

    def __init__(self, html: str):
        self.lines: list[Line] = []
        # Open elements: name, whether their text is left out.
        self.open: list[tuple[str, bool]] = []
        self.count: dict[str, int] = {}
        self.left_out = 0
        self.depth = self.last_depth = self.lowest = 0
        self.pieces: list[str] = []
        self.plain = 0
        at = 0
        while (tag := MARKUP.search(html, at)) is not None:
            self.text(html[at:tag.start()])
            at = tag.end()
            end, name = tag[1], (tag[2] or "").lower()
            if end:
                self.leave(name)
            elif name in RAW:
                close = RAW[name].search(html, at)
                at = close.start() if close else len(html)
            elif name:
                self.enter(name, tag[3])
        self.text(html[at:])
        self.end_line()

    def text(self, raw: str) -> None:
        if raw and not self.left_out:
            text = unescape(raw)
            self.pieces.append(text)
            if not self.count.get("a") or self.count.get("article") or any(map(self.count.get, HEADINGS)):
                self.plain += len(text.strip())

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            gap = self.last_depth + self.depth - 2 * self.lowest
            self.lines.append(Line(text, self.plain, 0 if self.count.get("article") else gap,
                                   bool(self.count.get("article")), bool(self.count.get("main"))))
            self.last_depth = self.lowest = self.depth
        self.pieces, self.plain = [], 0

    def enter(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self.end_line()
            # A new block ends an open paragraph, and a new item the one before.
            self.leave("p")
            if name in ("li", "dt", "dd"):
                self.leave(name)
        elif name == "br":
            self.text(" ")
        if name in VOID:
            return
        kind = kind_of(name, attributes)
        if kind == "main" or name == "h1":
            self.unwrap()
        if kind == "main" and name not in ("article", "main"):
            name = "main"
        hides = kind == "furniture" or (kind == "header" and not (self.count.get("article") or self.count.get("main")))
        self.open.append((name, hides))
        self.count[name] = self.count.get(name, 0) + 1
        self.left_out += hides
        self.depth += name in CONTAINERS

    def unwrap(self) -> None:
        """A form around an article or a page's heading holds the page; it isn't one to fill in."""
        if self.left_out and all(name == "form" for name, hides in self.open if hides):
            self.open = [(name, False) for name, _ in self.open]
            self.left_out = 0

    def leave(self, name: str) -> None:
        if name in BLOCKS:
            self.end_line()
        if name == "div" and not self.count.get("div"):
            name = "main"
        if not self.count.get(name):
            return
        if name not in CONTAINERS and name not in FURNITURE:
            # An inline element or a paragraph can't end the block that it stands in.
            for other, _ in reversed(self.open):
                if other == name:
                    break
                if other in BLOCKS:
                    return
        while True:
            last, hides = self.open.pop()
            self.count[last] -= 1
            self.left_out -= hides
            self.depth -= last in CONTAINERS
            self.lowest = min(self.lowest, self.depth)
            if last == name:
                return


def between_surge_and_dive(lines: list[Line]) -> list[Line]:
    """The lines of those stretches of the distribution that belong to the main text."""
    lengths, places = [0] * (WINDOW - 1), []
    for line in lines:
        lengths += [0] * min(line.gap, WINDOW)
        places.append(len(lengths))
        lengths.append(line.weight)
    lengths += [0] * WINDOW
    # sums[i] covers the lines from i to i + WINDOW - 1.
    sums = list(map(sum, zip(*(lengths[i:] for i in range(WINDOW)))))
    least = max(sums, default=0) * LEAST_PEAK
    kept = set()
    for filled, stretch in groupby(range(len(sums)), lambda i: sums[i] > 0):
        stretch = list(stretch)
        if filled and max(sums[i] for i in stretch) >= least:
            kept.update(range(stretch[0] + WINDOW - 1, stretch[-1] + 1))
    return [line for line, place in zip(lines, places) if place in kept]


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by single spaces."""
    lines = Page(html or "").lines
    total = sum(len(line.text) for line in lines)
    for inside in ("in_article", "in_main"):
        own = [line for line in lines if getattr(line, inside)]
        if own and 2 * sum(len(line.text) for line in own) >= total:
            lines = own
            break
    return " ".join(line.text for line in between_surge_and_dive(lines))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every page (page_id, url, html)."""

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    # Marked so that Spark doesn't evaluate it again for the length.
    found = pages.select("page_id", "url", texts.asNondeterministic()("html").alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page of a tables folder."""
    return extract(read_table(spark, tables, "pages"))
