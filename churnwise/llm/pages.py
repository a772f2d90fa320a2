"""Main text of web pages by text-to-tag ratio.

The standard library's HTML parser streams events; each block of text between
block-level tags becomes a line with its number of characters and tags. The ratio
of the two is high in articles and low in lists of links. Smoothed by a Gaussian
over neighbouring lines and split at a threshold between two clusters, it marks
the lines that belong to content. They only point out the article: the innermost
container that holds nearly all marked text is widened to the article or main
element around it or, where there is none, to the smallest container with all text
that is not a mere link. Every line of that region is kept, so that titles, leads
and sections of short paragraphs stay.

Containers that HTML names as something else (nav, footer, aside, form and so on,
or by role, class or id) never count as content, unless they are wrapped around
the article itself or, as forms may be, around most of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.batches import slices

SIGMA = 1.0  # lines
REGION_SHARE = 0.9  # of the marked text that the container which points out the article holds at least

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("html body main article section div td center".split())
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr li nav ol option p pre summary table tbody tfoot th thead title tr ul aside".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OTHER = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg "
    "canvas audio video dialog menu".split())
OTHER_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Elements that hold no article, even if there is one in them.
NEVER_ARTICLE = OTHER - {"form"}
#: Class and id names of parts beside the article. Every word of a name must speak of such a part: 'comment-list' is
#: one, while 'has-sidebar' and 'comments-open' tell something about the container around the article.
_OTHER_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|main|page|post|entry|article|global|top|bottom|primary|secondary)[_-]+)*"
    r"(?:(?:ads?|advert(?:s|isement|isements|ising)?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|notification|pagination|popup|promo(?:s|tion|tions)?|recommended|"
    r"related|replies|respond|share|sharing|sidebar|skip|social|sponsor(?:s|ed)?|subscribe|tags|toolbar)(?:[_-]+|(?!\S)))+"
    r"(?:(?:area|articles|bar|block|body|box|buttons?|container|form|icons?|inner|items?|links?|list|posts|section|slot|"
    r"stories|thread|widgets?|wrap|wrapper)(?:[_-]+|(?!\S)))*(?!\S)", re.IGNORECASE)


@dataclass
class Line:
    """Text between two block-level tags, with the innermost container and article element around it (0: none)."""

    container: int
    article: int
    parts: list[str] = field(default_factory=list)
    tags: int = 0
    only_links: bool = True  # and no heading

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Open(NamedTuple):
    """An open element and what the ones around it make of its content."""

    tag: str = ""
    number: int = 0
    hides: bool = False
    container: int = 0
    article: int = 0
    hidden_by: int = 0  # innermost part that is named as something else; below 0 in what never holds an article


class LineParser(HTMLParser):
    """Collects the lines of a page outside parts that are named as something else, except the parts ``shown``.

    Elements are numbered as they open. Each knows the one around it, so that a page
    takes time in proportion to its length, however deep it is nested.
    """

    def __init__(self, shown: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.shown = shown
        self.open = [Open()]
        self.tags: Counter[str] = Counter()  # open ones
        self.hidden = 0
        self.elements = 0
        self.around: dict[int, int] = {}  # the container around each container
        self.last: dict[int, int] = {}  # the last element inside each closed container
        self.articles: dict[int, str] = {}  # article and main elements by number
        self.hidden_around: dict[int, int] = {}  # the hidden part around each hidden part
        self.forms: set[int] = set()  # hidden for their tag alone
        self.held: dict[str, Counter[int]] = {"text": Counter(), "article": Counter(), "main": Counter()}  # by hidden part
        self.in_link = False
        self.lines = [Line(0, 0)]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # malformed; browsers read it as a comment
            return self.parse_bogus_comment(i)

    def _break(self) -> None:
        if self.lines[-1].parts:
            self.lines.append(Line(0, 0))
        self.lines[-1].container, self.lines[-1].article = self.open[-1].container, self.open[-1].article

    def inside(self, line: Line, container: int) -> bool:
        return container <= line.container <= self.last.get(container, self.elements)

    def _is_named_other(self, attrs: dict[str, str | None]) -> bool:
        return ("hidden" in attrs or (attrs.get("role") or "").lower() in OTHER_ROLES
                or any(_OTHER_NAMES.search(attrs.get(name) or "") for name in ("class", "id")))

    def _is_other(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        inside_article = self.tags["article"] or self.tags["main"]
        return tag in OTHER or tag == "header" and not inside_article or self._is_named_other(attrs)

    def wrappers(self) -> frozenset[int]:
        """Hidden parts around the main element, or around all articles, or forms, with more text than the rest of the page."""
        for counts in self.held.values():
            for part in sorted(self.hidden_around, reverse=True):
                counts[self.hidden_around[part]] += counts[part] if self.hidden_around[part] else 0
        text, articles, mains = (self.held[name] for name in ("text", "article", "main"))
        all_articles = sum(tag == "article" for tag in self.articles.values())
        return frozenset(part for part in self.hidden_around if mains[part] or text[part] > text[0] and (
            part in self.forms or all_articles and articles[part] == all_articles))

    def _push(self, tag: str, hides: bool) -> None:
        above, number = self.open[-1], self.elements
        hidden_by = above.hidden_by
        if hides and hidden_by >= 0:
            hidden_by = -1 if tag in NEVER_ARTICLE else number
            if hidden_by > 0:
                self.hidden_around[number] = above.hidden_by
        container, article = above.container, above.article
        if tag in CONTAINERS:
            self.around[number], container = container, number
        self.open.append(Open(tag, number, hides, container, number if tag == "article" else article, hidden_by))
        self.tags[tag] += 1
        self.hidden += hides

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.elements += 1
        self.lines[-1].tags += 1
        self.in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        if tag in VOID:
            self.lines[-1].parts += [" "] if tag in ("br", "hr") and not self.hidden else []
            return
        if tag in ("p", "li", "option") and self.open[-1].tag == tag:
            self._close(len(self.open) - 1)
        other = self.elements not in self.shown and (tag in BLOCKS or tag in OTHER or bool(attrs)) and self._is_other(tag, dict(attrs))
        if tag in BLOCKS or tag in OTHER:
            if tag == "form" and other and not self._is_named_other(dict(attrs)):
                self.forms.add(self.elements)
            self._push(tag, other)
            if tag in ("article", "main"):
                self.articles[self.elements] = tag
                self.held[tag][self.open[-1].hidden_by] += 1
            self._break()
        elif other:
            self._push(tag, True)

    def _close(self, place: int) -> None:
        for element in self.open[place:]:
            self.tags[element.tag] -= 1
            self.hidden -= element.hides
            if element.tag in CONTAINERS:
                self.last[element.number] = self.elements
        del self.open[place:]

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        for place in range(len(self.open) - 1, 0, -1) if self.tags[tag] else ():
            if self.open[place].tag == tag:
                self._close(place)
                break
            if self.open[place].tag in CONTAINERS and tag not in CONTAINERS and tag not in OTHER:
                break  # a stray end tag does not close the containers around it
        if tag == "a" or tag in BLOCKS:
            self.in_link = False
        if tag in BLOCKS:
            self._break()

    def handle_data(self, data: str) -> None:
        self.held["text"][self.open[-1].hidden_by] += len(data.strip())
        if not self.hidden:
            self.lines[-1].parts.append(data)
            if data.strip() and not (self.in_link and not any(self.tags[tag] for tag in HEADINGS)):
                self.lines[-1].only_links = False


def parse(html: str, shown: frozenset[int] = frozenset()) -> LineParser:
    parser = LineParser(shown)
    parser.feed(html)
    parser.close()
    return parser


def smooth(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian average over neighbouring lines."""
    reach = max(1, int(np.ceil(3 * sigma)))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel, mode="full")[reach:reach + len(ratios)]
    return np.convolve(ratios, kernel, mode="full")[reach:reach + len(ratios)] / weights


def cluster_threshold(values: np.ndarray) -> float:
    """The middle between the means of two clusters; below all values if they do not differ."""
    low, high = float(values.min()), float(values.max())
    if high <= 2 * low:
        return low
    while True:
        middle = (low + high) / 2
        below, above = values[values < middle], values[values >= middle]
        means = (float(below.mean()) if len(below) else low), float(above.mean())
        if means == (low, high):
            return middle
        low, high = means


def content_region(parser: LineParser, lines: list[Line], marked: np.ndarray) -> int:
    """The container of the whole article, given the characters of each line that are marked; 0 for the page."""
    held: Counter[int] = Counter()
    for line, weight in zip(lines, marked, strict=True):
        held[line.container] += weight
    core = 0  # containers are numbered as they open, so the last one with enough text is the innermost
    for container in sorted(parser.around, reverse=True):
        if held[container] >= REGION_SHARE * marked.sum():
            core = container
            break
        held[parser.around[container]] += held[container]
    article = main = 0
    while core:
        article, main = (core if parser.articles.get(core) == tag else found for tag, found in (("article", article), ("main", main)))
        core = parser.around[core]
    if main and article:  # a title may stand before the article, but other articles are not part of it
        others = any(parser.inside(line, main) and line.article and not parser.inside(line, article) for line in lines)
        return article if others else min(main, article)
    if main or article:
        return main or article
    text = [line for line, weight in zip(lines, marked, strict=True) if weight or not line.only_links]
    region, last = (end((line.container for line in text), default=0) for end in (min, max))
    while region and last > parser.last.get(region, parser.elements):
        region = parser.around[region]
    return region


def main_text(html: str) -> str:
    """The article's blocks, white space folded, joined by empty lines; empty if there are none."""
    parser = parse(html)
    if wrappers := parser.wrappers():
        parser = parse(html, wrappers)
    lines = [(text, line) for line in parser.lines if (text := line.text())]
    if not lines:
        return ""
    lengths = np.array([len(text) for text, _ in lines], dtype=float)
    smoothed = smooth(lengths / np.array([max(1, line.tags) for _, line in lines]))
    marked = np.where(smoothed >= cluster_threshold(smoothed), lengths, 0.0)
    region = content_region(parser, [line for _, line in lines], marked)
    return "\n\n".join(text for text, line in lines if not region or parser.inside(line, region))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = [main_text(html or "") for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, the main text of the whole ``html`` and its code points, for every row.

    A null or empty page has an empty text; null and repeated ids are kept; an
    empty table gives no rows; other columns are ignored.
    """
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
