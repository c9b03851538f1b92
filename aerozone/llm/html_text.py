"""The main text of web pages, by the ratio of text to tags.

Running text has many characters between two tags; menus, link lists and teasers have
few. The standard library's parser turns a page into a stream of events, and from these
into lines, one for each block of the page. The lines' text-to-tag ratios are smoothed
with a Gaussian, so that a short paragraph between long ones counts as text, and lines
above the threshold form the content regions. If they lie in an article or main element, the
article is that element and those beside it that have content regions too, with all their
lines. On other pages it reaches from the first content region to the last one, and what
lies between them is kept as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerozone.llm.frames import schema_of

# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
_DROPPED = frozenset(
    "script style noscript template head title nav footer aside button select textarea iframe object svg canvas audio video dialog menu".split()
)
# Elements that run on in the same line.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
# Elements and words in an element's class, id or role that mark it as no part of an article,
# unless the article lies in it. "has-sidebar" speaks of what is beside the element, and page
# builders call any box "...-widget".
_WRAPPERS = ("form",)
_MARKED = re.compile(
    r"(?:(?:^|\s)widget|(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|comments?|disqus|replies|sidebar|menu|nav|navbar|navigation"
    r"|breadcrumbs?|share|sharing|social|related|newsletter|subscribe|signup|popup|modal|footer|masthead|pagination|complementary|contentinfo))(?=$|[\s_-])",
    re.I,
)
# Of these, only links and labels are meant: "share-price" can be running text.
_LINKS = re.compile(r"(?:^|[\s_-])(?:share|sharing|social)(?=$|[\s_-])", re.I)
# Characters per tag below which a line is a link or a label.
_LABEL_RATIO = 10
_ARTICLE = ("article", "main")
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_SMOOTHING = 2.0


class _Lines(HTMLParser):
    """Collects ``(text, tags, ids of the open elements)`` for each line of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.names = [""]
        self.marked: set[int] = set()
        self.links: set[int] = set()
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._text: list[str] = []
        self._tags = 0

    def _break(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, tuple(number for _, number, _ in self._open)))
        self._text, self._tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in _INLINE or tag in _VOID:
            self._tags += 1
            if tag == "hr":
                self._break()
            if tag in _VOID:
                return
        else:
            self._break()
            self._tags += 1
            if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and self._open[-1][0] == tag:
                self._open.pop()
        dropped = self._open[-1][2] or tag in _DROPPED or (tag == "header" and not self._inside_article())
        marked = False
        if not dropped and tag not in ("html", "body", *_ARTICLE):
            marked = tag in _WRAPPERS or any(value and name in ("class", "id", "role") and _MARKED.search(value) for name, value in attrs)
            # Only a block can hold the article.
            dropped = marked and tag in _INLINE
        if tag in _INLINE and not dropped:
            return
        self.names.append(tag)
        if marked:
            self.marked.add(len(self.names) - 1)
            words = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
            if tag not in _WRAPPERS and not _MARKED.search(_LINKS.sub(" ", words)):
                self.links.add(len(self.names) - 1)
        self._open.append((tag, len(self.names) - 1, dropped))

    def _inside_article(self) -> bool:
        return any(name in _ARTICLE for name, _, _ in self._open)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in _INLINE and tag not in _VOID:
            self._break()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                break
            # A stray end tag within a block doesn't close what is around the block.
            if self._open[depth][0] in ("table", "td", "article", "main", "section") and tag in ("p", "li", *_INLINE):
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)


def _smooth(values: Sequence[float], sigma: float = _SMOOTHING) -> list[float]:
    reach = math.ceil(3 * sigma)
    kernel = [math.exp(-(k * k) / (2 * sigma * sigma)) for k in range(-reach, reach + 1)]
    out = []
    for at in range(len(values)):
        low, high = max(0, at - reach), min(len(values), at + reach + 1)
        weights = kernel[low - at + reach : high - at + reach]
        out.append(sum(v * w for v, w in zip(values[low:high], weights, strict=True)) / sum(weights))
    return out


def _content_regions(lines: Sequence[tuple[str, int, tuple[int, ...]]]) -> list[bool]:
    """Which lines have a smoothed text-to-tag ratio of at least its deviation on the page."""
    ratio = _smooth([len(text) / max(1, tags) for text, tags, _ in lines])
    mean = sum(ratio) / len(ratio)
    threshold = math.sqrt(sum((r - mean) ** 2 for r in ratio) / len(ratio))
    return [r >= threshold for r in ratio]


def _running_text(lines: Sequence[tuple[str, int, tuple[int, ...]]]) -> dict[int, int]:
    """How many characters in content regions each element holds."""
    held: dict[int, int] = {}
    for (text, _, around), inside in zip(lines, _content_regions(lines), strict=True):
        if inside:
            for element in around:
                held[element] = held.get(element, 0) + len(text)
    return held


def _marked_around_article(parser: _Lines) -> set[int]:
    """The marked elements that hold the article, so that they can't be dropped."""
    held = _running_text(parser.lines)
    articles = {}
    for _, _, around in parser.lines:
        for depth, element in enumerate(around):
            if parser.names[element] in _ARTICLE:
                articles[element] = parser.marked.intersection(around[:depth])
    if articles:
        # Comments can be article elements too, but lie in more marked elements.
        return articles[min(articles, key=lambda e: (len(articles[e]), -held.get(e, 0)))]
    return {e for e in parser.marked if 2 * held.get(e, 0) > held[0]}


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by two line feeds; else empty."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser._break()
    if not parser.lines:
        return ""
    dropped = parser.marked and parser.marked - _marked_around_article(parser) - _running_links(parser)
    lines = [line for line in parser.lines if dropped.isdisjoint(line[2])]
    if not lines:
        return ""
    held = _running_text(lines)
    # The outermost article element around each line, and the element that it lies in.
    tops = [next(((e, around[n - 1]) for n, e in enumerate(around) if parser.names[e] in _ARTICLE), None) for _, _, around in lines]
    main = max((top for top in tops if top and held.get(top[0])), key=lambda top: (held[top[0]], -top[0]), default=None)
    if main:
        kept = [line for line, top in zip(lines, tops, strict=True) if top and top[1] == main[1] and held.get(top[0])]
    else:
        kept = _between_regions(lines, parser.names)
    return "\n\n".join(text for text, _, _ in kept)


def _running_links(parser: _Lines) -> set[int]:
    """The elements marked as links to share a page that hold running text all the same."""
    chars, tags = {}, {}
    for text, n, around in parser.lines:
        for element in parser.links.intersection(around):
            chars[element], tags[element] = chars.get(element, 0) + len(text), tags.get(element, 0) + n
    return {e for e in chars if chars[e] >= _LABEL_RATIO * tags[e]}


def _between_regions(lines: Sequence[tuple[str, int, tuple[int, ...]]], names: Sequence[str]) -> Sequence[tuple[str, int, tuple[int, ...]]]:
    """The lines from the first content region to the last one."""
    # Smoothing lifts links beside a region, but not headings: they belong to it.
    linked = [tags > 2 and len(text) < _LABEL_RATIO * tags and not any(names[e] in _HEADINGS for e in around) for text, tags, around in lines]
    inside = [n for n, region in enumerate(_content_regions(lines)) if region and not linked[n]]
    return lines[inside[0] : inside[-1] + 1] if inside else lines


def extract_text(pages: DataFrame, html_col: str = "html", keep: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and ``text``, the main text of the whole page; one row per row.

    Character references are decoded and white space within a block becomes one space.
    A null or empty page, and one without running text, has an empty text.
    """
    rows = pages.select(*keep, F.col(html_col).alias("_html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], "text"])

    return rows.mapInArrow(extract, schema_of(rows.schema.fields[:-1], "text string"))
