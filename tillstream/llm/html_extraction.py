"""Main text extraction from web pages using text-to-tag ratios.

The standard library's streaming parser splits a page into lines, one per block element, since line
breaks in the source are not significant. The lines' text-to-tag ratios are smoothed with a Gaussian
kernel and clustered into high and low. The region with the most text in high-ratio lines is
selected as the main content. Text in links, and in elements marked up as boilerplate, does not
count towards a ratio.
"""

import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tasks import map_texts

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set("blockquote dd dt figcaption li p pre".split())
_CONTAINER_TAGS = set("article body center div html main section td".split())
_GROUPING_TAGS = set(
    "address caption details dl fieldset figure hr ol summary table th tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _CONTAINER_TAGS | _GROUPING_TAGS
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Words in classes, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Names such as "has-sidebar" or "tag-cookies" are modifiers and do not identify an element's role.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}
_WRAPPER_TYPES = {"form", "sidebar", "widget"}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# The parser fails on character references with thousands of digits. Truncating to eight is safe,
# as that already exceeds the largest code point.
_OVERLONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_MAX_LINK_DENSITY = 0.7
_MAX_TAGS_OF_LINKED_TEXT = 6
_HEADLINE_BONUS = 3
_ARTICLE_BONUS = 3


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``, and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks are separated by a blank line. Null pages and pages without content yield an
    empty string. Malformed markup is parsed on a best-effort basis. ``sigma`` is the standard
    deviation of the smoothing kernel, in lines.
    """

    def extract_batch(html_docs: list[str]) -> pa.Array:
        return pa.array([main_text(html, sigma) for html in html_docs], pa.string())

    extracted_df = pages.withColumn(
        "text", map_texts(pages.sparkSession, "html", extract_batch, "string")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, sigma: float = 1.0) -> str:
    lines = _parse_lines(html)
    ratios = _text_to_tag_ratios(lines)
    if not ratios.any():
        return ""
    smoothed = smooth(np.log1p(ratios), sigma)
    threshold = min(two_means_threshold(smoothed), smoothed[ratios > 0].max())
    dense_indices = np.flatnonzero((smoothed >= threshold) & (ratios > 0)).tolist()
    return "\n\n".join(
        line.text for line in _select_content_lines(lines, dense_indices)
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return a Gaussian moving average, renormalized at the edges over the available values."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (np.convolve(values, kernel) / weights)[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at zero.

    Fixing that centroid prevents a page that is all content from being split in two.
    """
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element, with the state inherited from its ancestors and the lines it spans."""

    tag: str
    classes: str = ""
    parent: "_Element | None" = None
    block: "_Element | None" = None
    container: "_Element | None" = None
    article: "_Element | None" = None
    furniture: str = ""
    unseen: bool = False
    link: bool = False
    position: tuple[int, int] = (0, 0)
    first_line: int = 0
    end_line: int = 0

    @property
    def is_one_line(self) -> bool:
        return self.end_line - self.first_line == 1

    def is_twin_of(self, other: "_Element") -> bool:
        return (self.parent, self.tag, self.classes) == (
            other.parent,
            other.tag,
            other.classes,
        )


@dataclass(slots=True)
class _Line:
    text: str
    link_share: float
    tags: int
    block: _Element

    @property
    def is_furniture(self) -> bool:
        """Whether the line is boilerplate, based on its markup or link density.

        Paragraphs and headings with few tags are exempt from the link density check.
        """
        is_prose = (
            self.block.tag in ("p", *_HEADING_TAGS)
            and self.tags <= _MAX_TAGS_OF_LINKED_TEXT
        )
        return bool(self.block.furniture) or (
            self.link_share > _MAX_LINK_DENSITY and not is_prose
        )

    @property
    def region(self) -> _Element:
        """The enclosing article, or else the container in which the line is a paragraph."""
        container = self.block.container
        if container is self.block and container.is_one_line:
            container = (container.parent or container).container
        return self.block.article or container


def _parse_lines(html: str) -> list[_Line]:
    """Parse a page into lines.

    A form, sidebar or widget around the only headline is treated as a layout wrapper rather than
    boilerplate if that more than doubles the sum of the text-to-tag ratios.
    """
    html = _OVERLONG_CHARREF_PATTERN.sub(
        r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    lines = _LineReader().read(html)
    headlines = [line.block for line in lines if line.block.tag == "h1"]
    if len(headlines) != 1 or headlines[0].furniture not in _WRAPPER_TYPES:
        return lines
    wrapper_positions, element = set(), headlines[0]
    while element.furniture:
        wrapper_positions.add(element.position)
        element = element.parent
    unwrapped_lines = _LineReader(wrapper_positions).read(html)
    has_more_content = (
        _text_to_tag_ratios(unwrapped_lines).sum()
        > 2 * _text_to_tag_ratios(lines).sum()
    )
    return unwrapped_lines if has_more_content else lines


class _LineReader(HTMLParser):
    """Converts parser events into lines, closing elements whose end tags are missing.

    Elements that start at ``wrapper_positions`` are not classified as boilerplate.
    """

    def __init__(self, wrapper_positions: Container[tuple[int, int]] = ()):
        super().__init__()
        self._wrappers = wrapper_positions
        self.lines: list[_Line] = []
        self._current = root = _Element("")
        root.block = root.container = root
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._current.unseen:
            if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
                self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._close_through(self._current.block.tag)
            if tag == "br":
                self._parts.append(" ")
                self._after_break = True
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._current = self._child(tag, dict(attrs))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            self._close_through(tag)

    def handle_data(self, data: str) -> None:
        element = self._current
        if not element.unseen and element.furniture == element.block.furniture:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if element.link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def read(self, html: str) -> list[_Line]:
        self.feed(html)
        self.close()
        self._close_through("")
        return self.lines

    def _child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._current
        child = _Element(
            tag, attributes.get("class") or "", parent, first_line=len(self.lines)
        )
        child.unseen = parent.unseen or tag in _NON_TEXT_TAGS
        child.link = parent.link or (tag == "a" and "href" in attributes)
        child.block = child if tag in _BLOCK_TAGS and not child.unseen else parent.block
        child.container = child if tag in _CONTAINER_TAGS else parent.container
        child.position = self.getpos()
        if child.position not in self._wrappers:
            child.furniture = _classify_boilerplate(tag, attributes, parent)
        child.article = parent.article or (child if tag == "article" else None)
        return child

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._current
            if element.block is element:
                self._end_line()
            element.end_line = len(self.lines)
            self._open[element.tag] -= 1
            self._current = element.parent or element
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            link_density = min(self._link_chars / len(text), 1)
            self.lines.append(
                _Line(text, link_density, self._tags, self._current.block)
            )
            self._tags = 0
        self._parts.clear()
        self._link_chars = 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


def _classify_boilerplate(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> str:
    """Return an element's own or inherited boilerplate type, or an empty string if it has none."""
    if tag in ("html", "body", "main") or attributes.get("role") == "main":
        return ""
    # Some sites wrap the whole page in a form, and an article's header contains its headline.
    is_wrapped_page = parent.furniture == "form" and tag == "article"
    is_headline = (
        parent.furniture == "header" and parent.article and tag in _HEADING_TAGS
    )
    if parent.furniture and not (is_wrapped_page or is_headline):
        return parent.furniture
    if tag in _BOILERPLATE_TAGS:
        return tag
    if _is_hidden(attributes):
        return "hidden"
    if not attributes or tag in _HEADING_TAGS:
        return ""
    return _classify_boilerplate_by_name(
        " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    )


@lru_cache(maxsize=4096)
def _classify_boilerplate_by_name(names: str) -> str:
    for name in names.split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if (matches := words & _BOILERPLATE_WORDS) and not words & _MODIFIER_WORDS:
            return min(matches)
    return ""


def _text_to_tag_ratios(lines: list[_Line]) -> np.ndarray:
    """Return the number of non-link characters per tag for each line.

    Boilerplate scores zero. If any articles contain a headline, so do all lines outside them.
    """
    headline_articles = {line.block.article for line in _find_headlines(lines)} - {None}
    return np.array(
        [
            (
                0
                if line.is_furniture
                or (headline_articles and line.block.article not in headline_articles)
                else len(line.text) * (1 - line.link_share) / max(line.tags, 1)
            )
            for line in lines
        ]
    )


def _find_headlines(lines: list[_Line]) -> list[_Line]:
    return [line for line in lines if line.block.tag == "h1" and not line.is_furniture]


def _select_content_lines(lines: list[_Line], dense_indices: list[int]) -> list[_Line]:
    """Score regions by their dense text and return the lines of the best and its continuations."""
    scores = Counter()
    for index in dense_indices:
        scores[lines[index].region] += len(lines[index].text)
    headline_regions = {line.region for line in _find_headlines(lines)}
    for region in scores:
        follows_headline = region.first_line and _find_headlines(
            [lines[region.first_line - 1]]
        )
        scores[region] *= (
            _HEADLINE_BONUS if region in headline_regions or follows_headline else 1
        )
        scores[region] *= _ARTICLE_BONUS if region.tag in ("article", "main") else 1
    best_region = max(scores, key=scores.get)
    article_regions = _find_article_regions(best_region, scores, lines)

    # Trim sparse, non-prose lines at the edges unless an <article> element marks the boundaries.
    is_dense = set(dense_indices).__contains__
    content_indices = [
        index
        for index, line in enumerate(lines)
        if line.region in article_regions
        and (best_region.article or is_dense(index) or line.block.tag in _PROSE_TAGS)
    ]
    start, end = content_indices[0], content_indices[-1] + 1
    if (
        start
        and best_region not in headline_regions
        and lines[start - 1].block.tag == "h1"
    ):
        start -= 1
    return [line for line in lines[start:end] if not line.is_furniture]


def _find_article_regions(
    best_region: _Element, candidates: Iterable[_Element], lines: list[_Line]
) -> set[_Element]:
    """Return the regions an article spans: sections, matching siblings or one per paragraph."""
    if best_region.is_one_line and not best_region.article:
        regions = (line.region for line in lines)
        return {
            region
            for region in regions
            if region.is_one_line and region.is_twin_of(best_region)
        }
    if not best_region.classes and best_region.tag in ("div", "td"):
        return {best_region}
    siblings = {region for region in candidates if region.is_twin_of(best_region)}
    return (
        siblings | {best_region.parent}
        if best_region.tag == "section" and len(siblings) > 1
        else siblings
    )
