"""The main text of web pages, without the page's furniture.

The standard library's parser streams a page's tags and texts. Each block of text
becomes a line with its number of characters for each tag in it. Menus, footers and the
like are left out by their element. Forms, and parts whose role or class names a notice,
an advert or comments, are left out too, unless most of the page's text is in them: then
they only frame the page. A line counts as content where the ratios, smoothed
over the lines around it, lie in the upper of two clusters. The main text reaches from the
first such line to the last, and on to the next list of links on either side. If most of
the content lies in one element that the page marks as its article, that element's lines
are the main text; if most lies outside such elements, they are teasers and left out.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import partial
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that never close, and those that start a new line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt"
                   " fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main"
                   " menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without main text, wherever they stand.
LEFT_OUT = frozenset("head title script style noscript template nav footer aside button select textarea"
                     " dialog menu iframe object svg canvas audio video".split())
ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog menu"
                  " menubar toolbar".split())
#: Words in a class or id that hint at such parts.
NAMES = frozenset("ad ads adsense advert advertisement adverts advertising sponsor sponsored promo promotion"
                  " banner cookie cookies consent gdpr notice notices alert popup modal overlay newsletter"
                  " subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs"
                  " footer comment comments commentlist disqus respond replies share sharing social related"
                  " recommended widget toolbar pagination pager".split())
#: Lines over which ratios are smoothed, as the deviation of a Gaussian.
SPREAD = 1.0
#: Characters from which a line is running text, and the share of a page's text that no mere part of it holds.
RUNNING, FRAME = 60, 0.75


class Line(NamedTuple):
    text: str
    ratio: float  # characters for each tag
    links: int  # if most of the text is in links, their number
    title: bool
    article: int  # the outermost article element around it; 0: none
    hinted: tuple[int, ...]  # the elements around it that hint at a part without main text


class Element(NamedTuple):
    tag: str
    left_out: bool
    article: int
    hinted: tuple[int, ...]


class PageLines(HTMLParser):
    """Collects the lines of text that are not left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, 0, ())]
        self.lines: list[Line] = []
        self.elements = 0
        self.tags, self.links, self.linked, self.parts = 0, 0, 0, []

    def element(self, tag: str, attributes) -> Element:
        above = self.open[-1]
        self.elements += 1
        values = {k: (v or "").lower() for k, v in attributes}
        named = re.split(r"[^a-z]+", f"{values.get('class', '')} {values.get('id', '')}")
        out = tag in LEFT_OUT or tag == "header" and not above.article or "hidden" in values
        hint = tag == "form" or values.get("role") in ROLES or not NAMES.isdisjoint(named)
        return Element(tag, above.left_out or out,
                       above.article or (self.elements if tag in ("article", "main") else 0),
                       (*above.hinted, self.elements) if hint and tag not in ("html", "body") else above.hinted)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, len(text) / (1 + self.tags), max(1, self.links) * (2 * self.linked > len(text)),
                                   any(x.tag == "h1" for x in self.open), self.open[-1].article, self.open[-1].hinted))
        self.tags, self.links, self.linked, self.parts = 0, 0, 0, []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
            if self.open[-1].tag == "p":
                self.open.pop()  # a paragraph ends where the next block starts
        self.tags += 1
        self.links += tag == "a"
        if tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            self.open.append(self.element(tag, attrs))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self.open[-1].left_out:
            self.parts.append(data)
            if any(x.tag == "a" for x in self.open):
                self.linked += len(data.strip())


def upper_cluster(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the denser of two clusters of smoothed ratios; all, if they are alike."""
    reach = int(3 * SPREAD)
    weights = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * SPREAD ** 2))
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), mode="valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = np.abs(smooth - high) <= np.abs(smooth - low)
        if upper.all():
            return upper
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    return upper


def content_lines(lines: list[Line]) -> list[Line]:
    """The lines from the first dense one to the last, those around them up to a list of links, and titles."""
    if not lines:
        return []
    in_list = []
    for _, run in groupby(lines, key=lambda x: x.links > 0):
        run = list(run)
        in_list += [sum(x.links for x in run) > 1] * len(run)
    # Logarithms keep short paragraphs together with long ones, apart from links.
    dense = np.flatnonzero(upper_cluster(np.log1p([x.ratio for x in lines])))
    dense = [i for i in dense if not in_list[i]] or dense
    first, last = dense[0], dense[-1]
    while first > 0 and not in_list[first - 1]:
        first -= 1
    while last + 1 < len(lines) and not in_list[last + 1]:
        last += 1
    return [x for i, x in enumerate(lines) if first <= i <= last or x.title]


def without_parts(lines: list[Line]) -> list[Line]:
    """The lines outside the elements that hint at a part without main text, and inside those that frame the page."""
    size, running = Counter(), set()
    for line in lines:
        if not line.links:
            size.update(dict.fromkeys((0, *line.hinted), len(line.text)))
            running.update(line.hinted if len(line.text) >= RUNNING else ())
    frames = {x for x in running if size[x] >= FRAME * size[0]}
    return [x for x in lines if frames.issuperset(x.hinted)]


def article_lines(content: list[Line], lines: list[Line]) -> list[Line]:
    """All lines of the article element that holds most of the content, or the content around such elements."""
    size = Counter()
    for line in content:
        size[line.article] += len(line.text)
    article, most = max(size.items(), key=lambda x: x[1], default=(0, 0))
    if 2 * most <= size.total():
        return content
    return [x for x in (lines if article else content) if x.article == article]


def main_text(html: str | None) -> str:
    """The main text, one line for each block; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = without_parts(page.lines)
    return "\n".join(x.text for x in article_lines(content_lines(lines), lines))


def extract_batches(batches, at: int):
    for batch in batches:
        texts = [main_text(html) for html in batch.column(at).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(c for i, c in enumerate(batch.columns) if i != at), pa.array(texts, pa.string())],
            names=[*(n for i, n in enumerate(batch.schema.names) if i != at), "main_text"])


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text`` in place of ``html_col``; all other columns stay.

    White space in a block becomes one space; blocks follow each other by a line
    break. A null or empty page, or one without main text, has an empty text. A column
    named ``main_text`` in the input is replaced.
    """
    pages = pages.drop("main_text") if html_col != "main_text" else pages
    kept = [f for f in pages.schema if f.name != html_col]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "main_text string"])
    return pages.mapInArrow(partial(extract_batches, at=pages.columns.index(html_col)), schema)
