"""Main text of web pages by text-to-tag ratio.

The standard library's streaming parser turns a page into lines, one per block
element. Each line's ratio of text to tags, up to that of a long paragraph, is
smoothed with its neighbours' by a Gaussian; lines above the threshold, the spread of
the smoothed ratios, are content. A region, the lines of one container, is taken as a
whole if most of its text is content, so that short paragraphs between long ones are
not lost. Lists, quotes and tables are part of the container around them, unless most
of their text is links. So is every other part of an article.

Tags, roles and class names that usually mean menus, comments or adverts lower the ratio
of the lines inside, which then are a region of their own. A container that holds most of
the page's text while no article lies outside it is no such thing, whatever its name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import column, result_type, steps

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never read.
UNREAD = frozenset("audio button canvas datalist head iframe map math noembed noframes noscript object option script select style svg template textarea title video".split())
#: Elements that usually stand beside an article.
ASIDE = frozenset("aside dialog footer form menu nav".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in a class or id that name page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter"
    " notice notices notification pagination pager paywall popup promo promotion recommended related replies reply responses share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE = frozenset(("article", "main"))
#: Elements that hold one line, and those that group lines inside a container.
_LINE = INLINE | frozenset("p li h1 h2 h3 h4 h5 h6".split())
_GROUP = _LINE | frozenset("blockquote caption dd details dl dt figcaption figure ol pre summary table tbody td tfoot th thead tr ul".split())
#: Characters a tag of a long paragraph. More do not count, or one huge block would lift the threshold above all others.
_LONG = 200
_WORDS = re.compile(r"[a-z]+")
#: Factor of the ratio of lines in page furniture, and the least threshold as a share of the highest ratio.
_LOWERED, _LEAST = 0.05, 0.1


def _hidden(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    return tag in UNREAD or any(
        name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in (value or "").replace(" ", "").lower() for name, value in attrs
    )


def _furniture(tag: str, attrs: list[tuple[str, str | None]], inside_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not inside_article:
        return True
    for name, value in attrs:
        if name == "role" and (value or "").lower() in ROLES:
            return True
        if name in ("class", "id") and value and tag not in ("html", "body", "article", "main") and not FURNITURE.isdisjoint(_WORDS.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())):
            return True
    return False


class _Element(NamedTuple):
    """An open element with the numbers of what it stands in; 0 is nothing."""

    tag: str
    article: int = 0
    group: int = 0
    holder: int = 0
    furniture: int = 0


class _Lines(HTMLParser):
    """``lines`` holds text, number of tags, characters in links and the innermost element of every line; ``within`` the furniture that each piece of furniture stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, _Element]] = []
        self.open = [_Element("")]
        self.within = [0]
        self.counts: Counter[str] = Counter()
        self.made = self.tags = self.linked = 0
        self.skip = 0  # depth of the stack at which text is not read
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.linked, self.open[-1]))
        self.text, self.tags, self.linked = [], 0, 0

    def close_to(self, depth: int) -> None:
        self.counts.subtract(e.tag for e in self.open[depth:])
        del self.open[depth:]
        if self.skip >= depth:
            self.skip = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            if not self.skip:
                self.flush()
            for i in range(len(self.open) - 1, 0, -1):  # a block ends an open paragraph, an item the item before it
                name = self.open[i].tag
                if name == "p" or name == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    self.close_to(i)
                    break
                if name not in INLINE:
                    break
        if tag in VOID:
            return
        self.made += 1
        if not self.skip and _hidden(tag, attrs):
            self.skip = len(self.open)
        around = self.open[-1]
        article, furniture = around.article or self.made * (tag in _ARTICLE), around.furniture
        if not self.skip and _furniture(tag, attrs, around.article > 0):
            self.within.append(furniture)
            furniture = len(self.within) - 1
        self.open.append(_Element(tag, article, around.group if tag in _LINE else self.made, article or (around.holder if tag in _GROUP else self.made), furniture))
        self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE and not self.skip:
            self.flush()
        for i in range(len(self.open) - 1, 0, -1) if self.counts[tag] > 0 else ():
            if self.open[i].tag == tag:
                self.close_to(i)
                break
            if tag in INLINE and self.open[i].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.skip:
            self.text.append(data)
            if self.counts["a"] > 0:
                self.linked += len(data)


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    reach = max(1, int(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, "edge"), kernel / kernel.sum(), "valid")


def main_text(html: str, sigma: float = 1.0) -> str:
    """Blocks of the page's content regions in page order, one a line."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    if not parser.lines:
        return ""
    texts, tags, linked, inside = zip(*parser.lines, strict=True)
    _, articles, groups, holders, furniture = (np.array(x) for x in zip(*inside, strict=True))
    sizes = np.array([len(t) for t in texts], float)
    plain = np.maximum(0, sizes - np.minimum(linked, sizes))
    beside = _beside(parser.within, furniture, plain, articles > 0)[furniture]
    smooth = _smooth(np.minimum(plain / np.maximum(1, tags), _LONG), sigma)
    ratio = smooth * np.where(beside, _LOWERED, 1.0)
    content = ratio >= min(max(ratio.std(), _LEAST * smooth.max()), smooth.max())
    _, group = np.unique(groups, return_inverse=True)
    links = np.bincount(group, plain) <= 0.5 * np.bincount(group, sizes)
    _, region = np.unique(np.where(beside, -furniture, np.where(links[group], groups, holders)), return_inverse=True)
    kept = np.bincount(region, plain * content) > 0.5 * np.bincount(region, sizes)
    if not kept.any():
        kept = np.bincount(region, plain * (articles > 0) * ~beside) > 0
    return "\n".join(t for t, k in zip(texts, kept[region], strict=True) if k)


def _beside(within: list[int], furniture: np.ndarray, plain: np.ndarray, article: np.ndarray) -> np.ndarray:
    """For each piece of furniture whether its text stands beside the article, and doesn't hold it."""
    held = np.bincount(furniture, plain, minlength=len(within))
    for i in range(len(within) - 1, 0, -1):
        held[within[i]] += held[i]
    free = (furniture == 0) & (plain > 0)
    outside = np.inf if (free & article).any() else plain[free & (plain >= _LONG / 2)].sum()
    beside = np.zeros(len(within), bool)
    for i in range(1, len(within)):
        beside[i] = beside[within[i]] or held[i] <= max(held[0], _LONG) / 2 or outside > held[i] / 10
    return beside


def extract_main_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """``id_column, url, text, n_chars`` for every page.

    Null, empty and text-free pages give the empty text. White space inside a block
    becomes one space, character references are decoded, and nothing is cut short.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "html"):
            texts = [main_text(h or "") for h in column(batch, "html").to_pylist()]
            yield pa.RecordBatch.from_arrays([column(batch, "id"), column(batch, "url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_column).alias("id"), "url", F.col(html_column).alias("html"))
    return rows.mapInArrow(extract, result_type(pages, id_column, "url string, text string, n_chars long")).withColumnRenamed("id", id_column)
