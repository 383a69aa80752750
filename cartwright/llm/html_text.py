"""Main text of web pages: parser events, text density by line, and clustering into regions.

The standard library's parser delivers a page as events. Text between block tags forms lines,
each with the number of tags it holds. Lines inside elements that carry no article text, such as
menus or adverts, are left out. The ratio of text to tags, smoothed over neighbouring lines with
a Gaussian, separates dense lines from sparse ones at a threshold. Every article that holds dense
text is returned or, on pages without one, the element that holds all dense text, with the heading
above it and without copyright lines below it. Short lines between dense ones stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text runs on with the text around them.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that carry no article text.
OUTSIDE = frozenset("aside button canvas datalist dialog footer form head iframe input menu nav noscript object "
                    "script select style svg template textarea title".split())
#: Words in a class, id or role that mark an element of the same kind. A name counts if all its words
#: are of these or ``PART_WORDS``, so ``cookie-banner`` does and ``tag-cookies`` doesn't.
OUTSIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
                          "comments complementary consent contentinfo cookie cookies disqus footer menu modal nav "
                          "navbar navigation newsletter notice notices popup promo related respond search share "
                          "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that say which part of a page an element is, and not what it is about.
PART_WORDS = frozenset("area article bar block body bottom box button buttons container content form icons inner item left "
                       "link links list main outer page post posts right section signup site slot text top unit wrap "
                       "wrapper".split())
#: Those of ``OUTSIDE_WORDS`` that also mark an article, as each comment can be one. Others name its topics.
NO_ARTICLE_WORDS = frozenset("ad ads advert adverts advertisement advertising comment comments sponsored".split())
#: The same as ``OUTSIDE_WORDS``, but only around an article: inside it they hold its own heading.
HEADER_WORDS = frozenset(("header", "masthead"))
#: Elements that hold an article when they occur; an article's own heading stays in it.
ARTICLE = frozenset(("article", "main"))
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: How a copyright line begins.
COPYRIGHT = re.compile(r"(©|\(c\)|copyright\b|all rights reserved)", re.IGNORECASE)
#: Smoothing over this many lines on either side, as a standard deviation.
SPREAD = 1.0


class Open(NamedTuple):
    """An open element: its number, why its text is not article text (or empty), whether it is in an
    article, and the innermost element around its text that is not inline."""

    tag: str
    number: int
    outside: str
    in_article: bool
    block: str


class PageLines(HTMLParser):
    """Collects the lines of a page: text, number of tags, and the innermost element around each.

    ``parents`` has the element around each element, which comes before it. Time and memory grow
    with the page, however deep its elements are nested.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Open("", 0, "", False, "")]
        self.open_tags: Counter[str] = Counter()
        self.parents = [0]
        self.text: list[str] = []
        self.tags = 0
        self.lines: list[tuple[str, int, int]] = []
        self.articles: set[int] = set()
        self.headings: dict[int, str] = {}

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1].number))
            self.tags = 0
        self.text.clear()

    def is_outside(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """Why the element's text is not article text: the kind of element that holds it, or empty."""
        around = self.open[-1].outside
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value).lower()
        if tag in ("html", "body"):
            return around
        marks = lambda kind: any(not words.isdisjoint(kind) and words <= kind | PART_WORDS
                                 for words in (set(re.findall("[a-z]+", name)) for name in names.split()))
        if tag in ARTICLE and not marks(NO_ARTICLE_WORDS):  # some pages wrap everything in one form
            return "" if around == "form" else around
        if marks(OUTSIDE_WORDS):
            return around or "marked"
        header = tag == "header" or marks(HEADER_WORDS)
        if tag in OUTSIDE or header and not self.open[-1].in_article:
            return around if around not in ("", "form") else tag
        return around

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if tag == "br" and not self.open[-1].outside:
            self.text.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:  # these end an open paragraph, and an item ends the one before
            for ended in ("p", "li") if tag == "li" else ("p",):
                if self.open[-1].block == ended:
                    self.leave(ended)
        around, number, outside = self.open[-1], len(self.parents), self.is_outside(tag, attrs)
        if outside and not around.outside:
            self.end_line()
        is_article = tag in ARTICLE and not outside
        if is_article:
            self.articles.add(number)
        if tag in HEADINGS:
            self.headings[number] = tag
        self.parents.append(around.number)
        self.open_tags[tag] += 1
        self.open.append(Open(tag, number, outside, is_article or around.in_article, around.block if tag in INLINE else tag))

    def leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and whatever was left open inside it."""
        closed = "" if self.open_tags[tag] else tag
        while closed != tag:
            closed = self.open.pop().tag
            self.open_tags[closed] -= 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].outside:
            self.text.append(data)


def smoothed(values: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Values averaged with their neighbours, weighted by a Gaussian of ``spread`` lines."""
    reach = int(3 * spread)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * spread ** 2))
    near = lambda x: np.convolve(x, kernel)[reach:reach + len(x)]
    return near(values) / near(np.ones(len(values)))


def main_text(html: str) -> str:
    """The articles' blocks in page order, an empty line between them; empty if there are none.

    Pages of any length are read whole, and equal blocks or articles are all kept.
    """
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    lengths = np.array([len(text) for text, _, _ in page.lines], float)
    density = smoothed(lengths / (1 + np.array([tags for _, tags, _ in page.lines])))
    dense = density >= density.mean() - density.std()
    weight, held = [0.0] * len(page.parents), [0] * len(page.parents)
    for (_, _, element), length in zip(page.lines, np.where(dense, lengths, 0).tolist()):
        weight[element] += length
        held[element] += 1
    for element in range(len(weight) - 1, 0, -1):
        weight[page.parents[element]] += weight[element]
        held[page.parents[element]] += held[element]
    # The regions are the articles with dense text or, on pages without any, the innermost element
    # of several lines that holds all of it.
    articles = {element for element in page.articles if weight[element]}
    regions = articles or {max(element for element in range(len(weight))
                               if weight[element] == weight[0] and (held[element] > 1 or not element))}
    inside = [0 in regions]
    for element in range(1, len(weight)):
        inside.append(element in regions or inside[page.parents[element]])
    kept = [inside[element] for _, _, element in page.lines]
    if not articles:
        first, last = kept.index(True), len(kept) - 1 - kept[::-1].index(True)
        while last > first and COPYRIGHT.match(page.lines[last][0]):
            kept[last] = False
            last -= 1
        # The latest of the highest headings above, and what follows it.
        above = [(page.headings[element], -at) for at, (_, _, element) in enumerate(page.lines[:first]) if element in page.headings]
        if above:
            kept[-min(above)[1]:first] = [True] * (first + min(above)[1])
    return "\n\n".join(text for (text, _, _), keep in zip(page.lines, kept) if keep)


def extract_main_text(html: Column | str) -> Column:
    """The main text of each page; empty for null, empty and text-free pages."""
    @F.arrow_udf(T.StringType())
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(page.as_py() or "") for page in batch], pa.string())

    return extract(html)
