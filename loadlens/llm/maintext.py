"""Main text of web pages.

The page streams through the standard library's HTML parser, which gives lines of text:
the page's blocks.  Each line's ratio of text to tags is smoothed with a Gaussian window,
and a threshold from clustering the smoothed ratios splits dense lines from sparse ones.
The dense lines tell where the content is. If most of their text lies in articles, these are taken whole. Otherwise
everything below the element that holds the dense lines and their neighbours is taken, short paragraphs and headings
too, except lists of links.
Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are told by their elements, roles and
class names and left out. A class name does not count on an article, nor on an element with most of the text of a page
that has no article elsewhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = frozenset("article main section div td body".split())
NO_TEXT = frozenset("head script style noscript template title svg math iframe object canvas audio video textarea select "
                    "option datalist".split())
IN_HEAD = frozenset("title meta link style script base noscript template bgsound basefont".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog button".split())
ROLES = frozenset("navigation banner complementary contentinfo search dialog alert form menu menubar".split())
# Class names and ids of parts which are not the article: one of these words, or several joined.
MARKED = re.compile(r"(?:(?:^|[_-])(?:ads?|advert\w*|banners?|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|"
                    r"menus?|modal|nav|navbar|navigation|newsletter|notices?|overlay|pagination|popup|promos?|related|respond|"
                    r"share|sharing|sidebars?|signup|social|sponsor\w*|subscribe|toolbar|widgets?)(?=$|[_-]))+", re.I)
SIGMA = 1.0
MENU = 3  # links that make a region without other text a menu


class _Lines(HTMLParser):
    """Collects ``(region, text, tags)`` of every block outside boilerplate, and which marked element it is in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Tag, region, is it hidden, in an article, innermost element with a marked class name or id (0: none).
        self.stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
        self.marks: list[int] = []  # of each line
        self.around = [0]  # the marked element around each marked element
        self.lines: list[tuple[int, str, int]] = []
        self.articles: set[int] = set()
        self.parents = [0]  # of each region
        self.links: Counter[int] = Counter()  # in each region
        self.plain: set[int] = set()  # regions with text outside links
        self.linked = False
        self.text: list[str] = []
        self.tags, self.count = 0, 0
        self.ending = False  # the whole page has been fed

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end runs to the end of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 and self.ending else end

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((self.stack[-1][1], text, self.tags))
            self.marks.append(self.stack[-1][4])
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self._close("head")  # its end tag may be left out
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        if tag == "a":
            self.linked = True
            self.links[self.stack[-1][1]] += 1
        if tag in VOID or tag not in BLOCKS and tag not in NO_TEXT and tag != "button":
            return
        if tag == "p":
            self._close("p", until=REGIONS)
        _, region, hidden, inside, mark = self.stack[-1]
        if not hidden:
            given = {k: v or "" for k, v in attrs}
            hidden = (tag in NO_TEXT or tag in BOILERPLATE or tag == "header" and not inside or "hidden" in given
                      or given.get("role", "").lower() in ROLES)
            names = f"{given.get('class', '')} {given.get('id', '')}".split()
            if tag not in ("body", "article", "main") and ("role", "main") not in attrs and any(map(MARKED.fullmatch, names)):
                self.around.append(mark)
                mark = len(self.around) - 1
        if tag in REGIONS and not inside:
            self.count += 1
            self.parents.append(region)
            region = self.count
            if tag in ("article", "main") or ("role", "main") in attrs:
                inside = True
                self.articles.add(region)
        self.stack.append((tag, region, hidden, inside, mark))

    def unmarked(self) -> list[tuple[int, str, int]]:
        """Lines outside marked elements; one with most of the page's text counts as marked only beside an article."""
        size = [0] * len(self.around)
        for (_, text, _), mark in zip(self.lines, self.marks):
            size[mark] += len(text)
        total = sum(size)
        for mark in range(len(size) - 1, 0, -1):
            size[self.around[mark]] += size[mark]
        beside = any(region in self.articles and not mark for (region, *_), mark in zip(self.lines, self.marks))
        shown = [True] * len(size)
        for mark in range(1, len(size)):
            shown[mark] = not beside and 2 * size[mark] > total and shown[self.around[mark]]
        return [line for line, mark in zip(self.lines, self.marks) if shown[mark]]

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an element

    def _close(self, tag: str, until: frozenset = frozenset()) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if self.stack[i][0] in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self.tags += 1
        if tag == "a" or tag in BLOCKS:
            self.linked = False
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][2]:
            self.text.append(data)
            if not self.linked and any(map(str.isalnum, data)):
                self.plain.add(self.stack[-1][1])


def dense(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the upper of two clusters of Gaussian-smoothed ratios; all, when they do not differ."""
    reach = int(3 * SIGMA)
    window = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * SIGMA ** 2))
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), window / window.sum(), "valid")
    cut = smooth.mean()
    for _ in range(20):
        upper = smooth >= cut
        if upper.all():
            break
        moved = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if moved == cut:
            break
        cut = moved
    return smooth >= min(cut, smooth.max())


def main_text(html: str | None) -> str:
    """Main text of a page: its blocks in page order with an empty line between them; empty if there is none."""
    html = html or ""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"<(?:[a-zA-Z/!]|$)", html[last:last + 2]):
        html = html[:last]  # the page was cut off inside a tag
    parser = _Lines()
    parser.feed(html)
    parser.ending = True
    parser.close()
    parser._end_line()
    lines = parser.unmarked()
    if not lines:
        return ""
    articles = [region in parser.articles for region, *_ in lines]
    upper = dense(np.array([len(text) / max(1, tags) for _, text, tags in lines]))
    size = np.array([len(text) for _, text, _ in lines]) * upper
    if 2 * size[articles].sum() >= size.sum():
        return "\n\n".join(text for (_, text, _), inside in zip(lines, articles) if inside)
    lines = [x for x in lines if x[0] in parser.plain or parser.links[x[0]] < MENU]
    if not lines:
        return ""
    upper = dense(np.array([len(text) / max(1, tags) for _, text, tags in lines]))
    content = _below_common_ancestor({region for (region, *_), is_dense in zip(lines, upper) if is_dense}, parser.parents)
    return "\n\n".join(text for region, text, _ in lines if content[region])


def _below_common_ancestor(regions: set[int], parents: list[int]) -> list[bool]:
    """Which regions lie in the smallest one that holds all the given ones and what stands next to them.

    ``parents`` has the region around each region, which always has a smaller number.
    """
    left = {parents[r] for r in regions}
    for region in range(len(parents) - 1, 0, -1):
        if region in left and len(left) > 1:
            left.remove(region)
            left.add(parents[region])
    (top,) = left
    below = [False] * len(parents)
    for region, parent in enumerate(parents):
        below[region] = region == top or below[parent]
    return below


def extract(html: Column) -> Column:
    """``main_text`` of a column of whole pages; NULL and broken pages are parsed as far as they go."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return extracted(html)
