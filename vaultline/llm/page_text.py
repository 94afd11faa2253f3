"""Main text of web pages by text density.

The standard library's HTML parser turns a page into lines, one per block.
Each line's ratio of text to tags is smoothed with a Gaussian over its
neighbours; lines above the threshold mark the dense part of the page. The
article element that holds nearly all of it, or else the smallest section
that holds all of it, is the content region. All its lines are kept, short
ones too, and so are the headings beside it. Menus, notices, adverts, forms
and comments are left out by their element or by the words in its class or
id, unless the article itself stands in an element with such a word or in a
form around the page. An article without a title gets that of the page header.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from vaultline.llm.frames import map_texts

#: Width of the smoothing, in lines.
SIGMA = 1.0
#: Share of the dense text that an article element must hold to be the content region.
REGION_SHARE = 0.9

#: Elements that never hold article text.
_LEFT_OUT = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe svg object dialog menu".split()
)
#: Elements whose start and end break a line.
_BLOCKS = frozenset(
    "address article blockquote body br caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li "
    "main ol p pre section summary table tbody tfoot thead tr ul".split()
) | _LEFT_OUT | {"form", "header"}
#: Elements that can be a content region.
_SECTIONS = frozenset("body article main section div td".split())
_ARTICLES = ("article", "main")
#: A form with one of these stands around text, and perhaps around the whole page.
_PROSE = frozenset("p article main".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose id can name a part of the page; ids of others are link targets in a text.
_NAMED_PARTS = _SECTIONS | frozenset("ul ol dl table".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark what is not the article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_left_out(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether the element never holds article text, whatever its size."""
    return tag in _LEFT_OUT or tag == "label" or (any(k == "hidden" for k, _ in attrs) and (in_article or tag not in ("html", "body", *_ARTICLES)))


def _words(name: str) -> list[str]:
    return [part.lower() for part in _NAME_PARTS.findall(name)]


def _mark(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> str | None:
    """None if no word marks the element as an aside. Otherwise the id if
    only that marks it and says more than the word, or an empty string.
    An article's own header holds its title and is no aside."""
    if tag == "form" or (tag == "header" and not in_article):
        return ""
    if tag in ("html", "body", *_ARTICLES) and not in_article:
        return None
    of = {k: _words(v or "") for k, v in attrs if k in ("class", "id", "role")}
    if not _ASIDE_WORDS.isdisjoint(of.get("class", []) + of.get("role", [])):
        return None if tag in _HEADINGS else ""
    own = of.get("id", [])
    if tag not in _NAMED_PARTS or _ASIDE_WORDS.isdisjoint(own):
        return None
    return "" if _ASIDE_WORDS.issuperset(own) else " ".join(own)


class _Line(NamedTuple):
    text: str
    tags: int
    section: int
    mark: int
    heading: str


class _Lines(HTMLParser):
    """Collects the lines outside left-out elements, each with the number of
    the innermost section and marked element around it. ``section_in`` and
    ``mark_in`` lead from there outwards; 0 is the page. Inner elements have
    larger numbers than those around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []  # tag, left out, section and mark around it
        self.open_tags: Counter[str] = Counter()
        self.section = self.mark = 0
        self.sections, self.section_in, self.in_article = [""], [0], [False]
        self.marks, self.mark_in, self.form = [""], [0], [0]  # form: the mark of the form around a mark
        self.headers: set[int] = set()
        self.bare_forms: set[int] = set()
        self.lines: list[_Line] = []
        self.text: list[str] = []
        self.tags = 0
        self.skipped = 0
        self.heading = ""

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![`` starts a comment up to the next ``>``, as in browsers."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(_Line(text, self.tags, self.section, self.mark, self.heading))
            self.tags = 0
        self.text = []

    def _enter_mark(self, tag: str, mark: str) -> None:
        number = len(self.marks)
        self.marks.append(mark)
        self.mark_in.append(self.mark)
        self.form.append(number if tag == "form" else self.form[self.mark])
        if tag == "form":
            self.bare_forms.add(number)
        elif tag == "header":
            self.headers.add(number)
        self.mark = number

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_line()
            self.heading = tag if tag in _HEADINGS else self.heading if tag == "br" else ""
        elif tag in ("td", "th"):
            self.text.append(" ")
        self.tags += 1
        if tag in _EMPTY:
            return
        if tag in _PROSE:
            self.bare_forms.discard(self.form[self.mark])
        in_article = self.in_article[self.section]
        left_out = _is_left_out(tag, attrs, in_article)
        mark = None if left_out or self.skipped else _mark(tag, attrs, in_article)
        if not (left_out or mark is not None or tag in _SECTIONS or self.skipped):
            return  # only sections, marked and left-out parts need their end
        if mark is not None and tag not in _BLOCKS:
            self.end_line()
        self.open.append((tag, left_out, self.section, self.mark))
        self.open_tags[tag] += 1
        self.skipped += left_out
        if tag in _SECTIONS:
            self.sections.append(tag)
            self.section_in.append(self.section)
            self.in_article.append(in_article or tag in _ARTICLES)
            self.section = len(self.sections) - 1
        if mark is not None:
            self._enter_mark(tag, mark)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
            self.heading = ""
        self.tags += 1
        closed = "" if self.open_tags[tag] else tag
        while closed != tag:
            closed, left_out, section, mark = self.open.pop()
            if mark != self.mark:
                self.end_line()
            self.open_tags[closed] -= 1
            self.skipped -= left_out
            self.section, self.mark = section, mark

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)


def _around(number: int, outer: list[int]) -> set[int]:
    """The element, those around it and the page."""
    found = {0}
    while number:
        found.add(number)
        number = outer[number]
    return found


def _innermost(chosen: Container[int], outer: list[int]) -> list[int]:
    """For every element the innermost chosen one among itself and those
    around it; 0 if there is none."""
    found = [0] * len(outer)
    for n in range(1, len(outer)):
        found[n] = n if n in chosen else found[outer[n]]
    return found


def _dense(lines: list[_Line]) -> np.ndarray:
    """Lines whose smoothed text-to-tag ratio reaches one standard deviation."""
    ratios = np.array([len(text) / max(tags, 1) for text, tags, *_ in lines])
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    smooth = np.convolve(ratios, kernel / kernel.sum())[reach : reach + len(ratios)]
    return smooth >= min(smooth.std(), smooth.max())


def _without_asides(page: _Lines, lines: list[_Line]) -> list[_Line]:
    """The lines outside marked elements. Of these, the ones around the
    largest part of the article's text are no asides, nor are parts whose
    first line repeats their id, like a section on related work."""
    first: dict[int, str] = {}
    for line in lines:
        m = line.mark
        while m and m not in first:
            first[m] = line.text
            m = page.mark_in[m]
    asides = {m for m, text in first.items() if not page.marks[m] or page.marks[m] != " ".join(_words(text))}
    aside = _innermost(asides, page.mark_in)
    if not any(aside[line.mark] for line in lines):
        return lines
    dense = [line for line, is_dense in zip(lines, _dense(lines), strict=True) if is_dense]
    in_articles = [line for line in dense if page.in_article[line.section]]
    # Each line counts for its innermost mark, so that many comments do not add up.
    sizes = {0: 0}
    for line in in_articles or dense:
        sizes[aside[line.mark]] = sizes.get(aside[line.mark], 0) + len(line.text)
    around = _around(max(sizes, key=sizes.__getitem__), page.mark_in)
    return [line for line in lines if aside[line.mark] in around]


def _region(page: _Lines, lines: list[_Line]) -> int:
    """Number of the section that is the content region; 0 for the page."""
    held = [0] * len(page.sections)
    for line, dense in zip(lines, _dense(lines), strict=True):
        if dense:
            held[line.section] += len(line.text)
    for n in range(len(held) - 1, 0, -1):
        held[page.section_in[n]] += held[n]
    # Later numbers lie deeper, so the last one that holds enough is the smallest.
    article = max((n for n, size in enumerate(held) if page.sections[n] in _ARTICLES and size >= REGION_SHARE * held[0]), default=0)
    return article or max(n for n, size in enumerate(held) if size == held[0])


def _headings_beside(page: _Lines, lines: list[_Line], region: int, inside: list[int]) -> set[int]:
    """Places of the headings in the smallest section around the region that
    has any outside it; none if the region has its own title."""
    if any(line.heading == "h1" for line in lines if inside[line.section]):
        return set()
    shared = _innermost(_around(region, page.section_in), page.section_in)
    outside = {i: shared[line.section] for i, line in enumerate(lines) if line.heading and not inside[line.section]}
    return {i for i, n in outside.items() if n == max(outside.values())}


def main_text(html: str) -> str:
    """Article text of a page, one line per block; empty if it has none."""
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    apart = _innermost(page.headers | page.bare_forms, page.mark_in)
    lines = _without_asides(page, [line for line in page.lines if not apart[line.mark]])
    if not lines:
        return ""
    region = _region(page, lines)
    if region:
        inside = _innermost({region}, page.section_in)
        beside = _headings_beside(page, lines, region, inside)
        lines = [line for i, line in enumerate(lines) if inside[line.section] or i in beside]
    titles = []
    if not any(line.heading in ("h1", "h2") for line in lines[:1]):
        titles = [line for line in page.lines if apart[line.mark] in page.headers and line.heading == "h1"]
    return "\n".join(line.text for line in titles + lines)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text`` and its length ``n_chars``; other columns
    stay. NULL, empty and text-free pages give an empty text; repeated rows
    and an empty table need no special care."""

    def extract(html: str) -> tuple[str, int]:
        text = main_text(html)
        return text, len(text)

    return map_texts(pages, "html", extract, "text string, n_chars long")
