"""Main text of web pages by the distribution of text over line blocks.

A page becomes a list of lines, one per block element (paragraph, heading,
list item, table cell and so on) in page order. Text lengths are summed over
a sliding window of lines. Text starts where that sum surges and ends where
it dives; a page without a surge has its text where the sum is largest.

The sums find the text but not its exact ends, as a short last paragraph is
below any threshold. So each find grows to the ends of the element that holds
it, or to a menu: as many lines in a row as the window has, all of them links.

Lines that markup names as something else than the article weigh nothing and
are left out: menus, page headers and footers, sidebars, notices, adverts,
forms and reader comments. An element with such a name that holds most of the
page's text is a layout around the article instead. Lines in ``<article>`` and ``<main>`` elements have
extra weight. Those outside weigh less where one such element holds most of the
text, and fully where these elements are only teasers beside it. Link text
counts only inside such elements; elsewhere it may be a menu.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lines whose lengths are summed, and the sums at which the text surges and dives.
WINDOW = 3
SURGE_CHARS = 60
DIVE_CHARS = 25
# What a character in an article element counts.
ARTICLE_WEIGHT = 2

# Comments, declarations and tags. A quote counts only where an attribute's value starts, and a
# tag that is never closed ends before the next one, so broken markup is read once too.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<close>/)?(?P<tag>[a-z][a-z0-9:-]*+)"
    r"(?P<attributes>(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^<>=]++|=)*+)>?",
    re.IGNORECASE | re.DOTALL)
# Elements whose content is not text of the page, and where each of them ends.
RAW_ENDS = {tag: re.compile(rf"</{tag}\s*+>|\Z", re.IGNORECASE)
            for tag in "iframe noscript script style svg template textarea title".split()}
# Names of elements that are not part of an article, as class, id or role.
COMMENT_NAMES = frozenset("comment comments disqus".split())
ASIDE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary contentinfo cookie cookies "
    "footer menu nav navbar navigation newsletter notice popup promo related search share sharing sidebar social "
    "sponsored subscribe toolbar".split())
# What such names are combined with, as in "site-footer". With any other word, as in "related-work" or
# "content-sidebar-wrap", a name says something else.
PART_NAMES = frozenset(
    "area article articles bar block body bottom box buttons column consent container entry form global group header "
    "icons inner item items left links list main media message outer page panel post posts primary right secondary "
    "section signup site slot stories sub text thread title top unit widget widgets wrap wrapper".split())
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")

ASIDE_TAGS = frozenset("aside button dialog footer menu nav select".split())
ARTICLE_TAGS = frozenset("article main".split())
# Elements that can hold a whole text; others are parts of one.
CONTAINER_TAGS = frozenset("body center div section td".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end where the next one of the same kind begins.
SELF_ENDING = frozenset("dd dt li option p td th tr".split())


class Line(NamedTuple):
    text: str
    plain: int  # characters outside links
    aside: bool  # named as something else than the article
    article: int  # outermost article element around it, 0 for none
    element: int


class Element:
    """An element of the page, the lines ``[first, end)`` in it, and whether its markup names it as an aside."""

    def __init__(self, tag: str, parent: int, first: int, mark: int):
        self.tag, self.parent, self.first, self.end, self.mark = tag, parent, first, first, mark


# How sure it is that an element is no part of the article: its name may also be that of a layout.
NAMED, CERTAIN = 1, 2


def _mark(tag: str, attributes: str) -> int:
    """0, ``NAMED`` or ``CERTAIN`` by an element's tag, names and visibility."""
    if tag in ASIDE_TAGS:
        return CERTAIN
    if not attributes.strip():
        return NAMED if tag == "form" else 0
    lowered = attributes.lower()
    if "hidden" in lowered and HIDDEN.search(QUOTED.sub("", attributes)) or NOT_DISPLAYED.search(attributes):
        return CERTAIN
    mark = NAMED if tag == "form" else 0
    if tag not in ("body", "html"):
        for name in " ".join(a or b or c for a, b, c in NAMES.findall(lowered)).split():
            words = {word for word in re.split(r"[-_]+", name) if word and not word.isdigit()}
            if words & ASIDE_NAMES and words <= ASIDE_NAMES | PART_NAMES:
                mark = max(mark, CERTAIN if words & COMMENT_NAMES else NAMED)
    return mark


def _parse(page: str) -> tuple[list[tuple[str, int, int]], list[Element]]:
    """The page's lines as text, characters outside links and element, and all elements; element 0 is the page."""
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    plain = 0
    elements = [Element("", 0, 0, 0)]
    # Open elements as (tag, in a link, in a phrase that is left out, number).
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]

    def end_line() -> None:
        nonlocal plain
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                lines.append((text, plain, stack[-1][3]))
            parts.clear()
        plain = 0

    def close(depth: int) -> None:
        for *_, element in stack[depth:]:
            elements[element].end = len(lines)
        for tag, *_ in stack[depth:]:
            open_tags[tag] -= 1
        del stack[depth:]

    def add(text: str) -> None:
        nonlocal plain
        _, link, left_out, _ = stack[-1]
        if text and not left_out:
            parts.append(text)
            if not link:
                plain += len(text.strip())

    open_tags: Counter[str] = Counter([""])
    at = 0
    while found := MARKUP.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in RAW_ENDS:
            if not found["close"]:
                at = RAW_ENDS[tag].search(page, at).end()
            continue
        if tag == "br":
            add(" ")
        if tag not in INLINE_TAGS:
            end_line()
        if found["close"]:
            if open_tags[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth][0] == tag))
            continue
        if tag in VOID_TAGS or found["attributes"].rstrip().endswith("/"):
            continue
        if tag in SELF_ENDING and stack[-1][0] == tag:
            close(len(stack) - 1)
        _, link, left_out, parent = stack[-1]
        mark = _mark(tag, found["attributes"])
        inline = tag in INLINE_TAGS
        if inline and tag != "a" and not mark:
            continue  # changes nothing for the text inside it
        stack.append((tag, link or tag == "a", inline and (left_out or mark > 0), len(elements)))
        open_tags[tag] += 1
        elements.append(Element(tag, parent, len(lines), 0 if inline else mark))
    add(page[at:])
    end_line()
    close(0)
    return lines, elements


def _places(elements: list[Element], spared: Container[int] = ()) -> list[tuple[int, int]]:
    """Per element, the surest mark on it or around it, and the outermost article element around it or 0."""
    places = [(0, 0)]
    for number, element in enumerate(elements[1:], 1):
        mark, article = places[element.parent]
        if element.tag in ARTICLE_TAGS and not mark and not article:
            article = number
        own = element.mark or (CERTAIN if element.tag == "header" and not article else 0)
        places.append((max(mark, 0 if number in spared else own), article))
    return places


def _layout_elements(lines: list[tuple[str, int, int]], elements: list[Element]) -> set[int]:
    """Elements named as asides that hold the page's text, so their names are those of a layout.

    They have most of the text that is not certainly left out. A form with so
    much text is one around the whole page. Others also have to hold an article
    element, or there has to be neither one nor a surge of text without them.
    """
    places = _places(elements)
    before = [0, *accumulate(0 if places[element][0] == CERTAIN else plain for _, plain, element in lines)]
    outside = [0 if places[element][0] else plain for _, plain, element in lines]
    alone = not (any(article and not mark for mark, article in (places[element] for *_, element in lines))
                 or text_between(outside, WINDOW, SURGE_CHARS, DIVE_CHARS))
    holds_article = [element.tag in ARTICLE_TAGS and not element.mark for element in elements]
    for number in range(len(elements) - 1, 0, -1):
        holds_article[elements[number].parent] |= holds_article[number]
    return {number for number, element in enumerate(elements)
            if element.mark == NAMED and 2 * (before[element.end] - before[element.first]) > before[-1]
            and (element.tag == "form" or alone or holds_article[number])}


def page_lines(page: str) -> tuple[list[Line], list[Element]]:
    """The page's lines and the elements they are in; element 0 is the page."""
    lines, elements = _parse(page)
    places = _places(elements, _layout_elements(lines, elements))
    return [Line(text, plain, places[element][0] > 0, places[element][1], element)
            for text, plain, element in lines], elements


def text_between(weights: list[float], window: int, surge: float, dive: float) -> list[tuple[int, int]]:
    """Line ranges ``[start, end)`` from each surge of the windowed sum to its next dive."""
    before = [0, *accumulate(weights)]
    sums = [before[min(i + window, len(weights))] - before[i] for i in range(len(weights))]
    ranges, start = [], None
    for i, total in enumerate(sums):
        if start is None and total >= surge and weights[i]:
            start = i
        elif start is not None and total < dive:
            ranges.append((start, i))
            start = None
    if start is not None:
        ranges.append((start, len(weights)))
    return ranges


def _container(elements: list[Element], element: int, end: int) -> int:
    """The smallest element around ``element`` that holds all lines before ``end`` and can hold a whole text."""
    while element:
        found = elements[element]
        # An element with a single line is a paragraph, whatever its tag.
        if found.tag in CONTAINER_TAGS and found.end >= end and found.end - found.first > 1:
            break
        element = found.parent
    return element


def _until_menu(lines: list[Line], numbers: Iterable[int], window: int) -> list[int]:
    """The numbers of lines outside article elements up to the first ``window`` links in a row."""
    kept: list[int] = []
    links = 0
    for i in numbers:
        if lines[i].aside or lines[i].article:
            continue
        kept.append(i)
        links = 0 if lines[i].plain else links + 1
        if links == window:
            return kept[:-window]
    return kept


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE_CHARS, dive: int = DIVE_CHARS) -> str:
    """The article text of one page: its lines joined by newlines, or an empty string."""
    if not page:
        return ""
    lines, elements = page_lines(page)
    inside = [ARTICLE_WEIGHT * len(line.text) if line.article and not line.aside else 0 for line in lines]
    outside = [0 if line.article or line.aside else line.plain for line in lines]
    articles: Counter[int] = Counter()
    for line, weight in zip(lines, inside):
        articles[line.article] += weight
    share = min(1, sum(outside) / max([1, *articles.values()]))
    outside = [weight * share for weight in outside]

    in_articles, in_others = (text_between(weights, window, surge, dive) for weights in (inside, outside))
    if not in_articles and not in_others:
        # No surge: the text is where the sum is largest.
        weights = inside if any(inside) else outside
        most = max((sum(weights[i:i + window]) for i in range(len(weights)) if weights[i]), default=0)
        if not most:
            return ""
        found = text_between(weights, window, most, most)
        in_articles, in_others = (found, []) if weights is inside else ([], found)

    chosen = {lines[i].article for start, end in in_articles for i in range(start, end) if inside[i]}
    kept = {i for i, line in enumerate(lines) if line.article in chosen and not line.aside}
    finds: dict[int, tuple[int, int]] = {}
    for start, end in in_others:
        while not outside[end - 1]:
            end -= 1
        container = _container(elements, lines[start].element, end)
        finds[container] = (finds.get(container, (start, end))[0], end)
    for container, (start, end) in finds.items():
        kept.update(i for i in range(start, end) if not lines[i].aside and not lines[i].article)
        kept.update(_until_menu(lines, range(start - 1, elements[container].first - 1, -1), window))
        kept.update(_until_menu(lines, range(end, elements[container].end), window))
    return "\n".join(lines[i].text for i in sorted(kept))


@F.arrow_udf(T.StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())


def extract_text(page: Column) -> Column:
    """Main text of an HTML column; an empty string for null, empty or text-free pages.

    Each page is read on its own, whole and in time proportional to its
    length, so repeated rows give equal texts and an empty table an empty one.
    """
    return _main_texts(page)
