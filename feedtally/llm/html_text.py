"""Main text of web pages by scoring the element tree.

Every paragraph earns points for being there, for its length and for its commas, less the
share of its text that is link text. The points go to the element that holds the
paragraph and, halved at each step, to all above. The element with most points is the
core of the article. If it lies in an article or main element, all of that element is
kept. Elsewhere, what lies beside the core or beside an element around it is kept, however
deep each part is wrapped, unless most of its text is links; even then it stays if it
scores well, and so do its long paragraphs with few links. The text is written out one
line per block, in page order.

What is never article text is cut before scoring: scripts, styles, menus, page headers
and footers, sidebars, forms, and elements whose class, id or role as a whole says advert,
notice, comments or the like. An article's own header stays, as it holds the title. Time
grows with the length of a page, however deep its elements are nested.

Defined results: null, empty and text-free pages give an empty text. Markup may be
broken: unclosed elements end where their parent ends, and a new paragraph ends an open
one. Pages without any paragraph element are scored on their bare text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
CUT_TAGS = frozenset(
    "script style head title nav header footer aside form button select textarea template noscript iframe svg object canvas dialog".split()
)
#: Elements without content.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that flow within a block; every other one starts and ends a block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var".split()
)
#: An opening tag ends open elements of these kinds, up to the nearest of the second group.
CLOSES = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
}
#: A class, id or role made up of such words marks an element as not part of the article.
CUT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adbox adsense banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer copyright masthead complementary contentinfo "
    "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login "
    "share sharing social related recommended recommendations widget pagination pager search "
    "comment comments disqus reply replies".split()
)
#: Words that may stand beside them and say where or how it is laid out.
LAYOUT_WORDS = frozenset(
    "site page top bottom left right main primary secondary global mobile sticky wrapper wrap container inner outer box "
    "area section block list item items link links button buttons bar form slot unit posts articles stories post entry "
    "article user reader div wp js".split()
)
#: The page's header, not that of an article, which holds its title.
HEADER_WORDS = frozenset("header site top global mobile sticky wrapper wrap container inner bar".split())
#: Elements that say of themselves that they hold an article.
ARTICLE_TAGS = frozenset(["article", "main"])
#: Elements that are kept whatever their class says: blogs write an article's topics there.
KEPT_TAGS = frozenset(["html", "body", "main", "article"])

_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LONG_PARAGRAPH = 80
SIBLING_SHARE = 0.2
#: Beside the core of an article, parts with this share of link text are lists of links.
LINK_LIST_SHARE = 0.5


class _Element:
    __slots__ = ("tag", "parent", "cut", "in_article", "scored", "points", "held", "text", "links", "part")

    def __init__(self, tag: str, parent: _Element | None, cut: bool):
        self.tag, self.parent, self.cut = tag, parent, cut
        self.in_article = tag == "article" or parent is not None and parent.in_article
        #: Points as the core of the article (if any paragraph lies inside), and those of all text inside.
        self.scored = False
        self.points = self.held = 0.0
        self.text = self.links = 0
        #: The outermost element around this one that is not around the core.
        self.part: _Element | None = None


class _Blocks(HTMLParser):
    """Reads a page into ``blocks``: the element that holds each, its text and its link length."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = _Element("", None, False)
        #: All elements, parents first, and how many of each tag are open.
        self.elements = [self.at]
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[_Element, str, int]] = []
        self.pieces: list[str] = []
        self.links = 0

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                holder = self.at
                while holder.tag in INLINE_TAGS:
                    holder = holder.parent
                self.blocks.append((holder, text, min(self.links, len(text))))
            self.pieces, self.links = [], 0

    def leave(self, element: _Element) -> None:
        """Close ``element`` and all that is open inside it."""
        if element.tag not in INLINE_TAGS or self.at is not element:
            self.end_block()
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def nearest(self, tags: frozenset[str], within: frozenset[str] = frozenset()) -> _Element | None:
        if not any(self.open[tag] for tag in tags):
            return None
        element = self.at
        while element.parent is not None and element.tag not in within:
            if element.tag in tags:
                return element
            element = element.parent
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.pieces.append(" ")
            return
        if tag not in INLINE_TAGS:
            self.end_block()
            if paragraph := self.nearest(frozenset(["p"]), frozenset(["table", "button", "object"])):
                self.leave(paragraph)
            if tag in CLOSES and (open_one := self.nearest(*CLOSES[tag])):
                self.leave(open_one)
        own_header = tag == "header" and self.at.in_article
        cut = self.at.cut or tag in CUT_TAGS and not own_header or _cut_by_name(tag, attrs, self.at.in_article)
        self.at = _Element(tag, self.at, cut)
        self.elements.append(self.at)
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if element := self.nearest(frozenset([tag])):
            self.leave(element)

    def handle_data(self, data: str) -> None:
        if not self.at.cut:
            self.pieces.append(data)
            if self.open["a"]:
                self.links += len(data)


def _cut_by_name(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if value and name == "style" and "display:none" in value.replace(" ", "").lower():
            return True
        if value and name in ("class", "id", "role") and tag not in KEPT_TAGS:
            for mark in value.split():
                words = {word.lower() for word in _WORDS.findall(mark)}
                if words & CUT_WORDS and words <= CUT_WORDS | LAYOUT_WORDS:
                    return True
                if "header" in words and words <= HEADER_WORDS and not in_article:
                    return True
    return False


def main_text(html: str | None) -> str:
    """The article of one page, a line per block."""
    if not html:
        return ""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    for element, text, links in page.blocks:
        paragraph = element.tag in ("p", "pre", "blockquote", "li", "td", "dd") or element.tag[:1] == "h" and element.tag[1:].isdigit()
        holder = element.parent if paragraph else element
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        holder.points += points
        holder.scored = True
        element.held += points
        element.text += len(text)
        element.links += links
    if not page.blocks:
        return ""
    # Children come after their parents, so one pass from the end hands everything upward.
    for element in reversed(page.elements[1:]):
        above = element.parent
        above.points += element.points / 2
        above.scored |= element.scored
        above.held += element.held
        above.text += element.text
        above.links += element.links
    best = max((e for e in page.elements if e.scored), key=lambda e: e.points * (1 - e.links / max(e.text, 1)))
    best_points = best.points * (1 - best.links / max(best.text, 1))

    core, around, above = best, set(), best
    while above is not None:
        around.add(above)
        if above.tag in ARTICLE_TAGS:
            core = above
        above = above.parent
    inside = {core}
    for element in page.elements[1:]:
        if element.parent in inside:
            inside.add(element)
        if element not in around:
            element.part = element.parent.part or element

    def kept(element: _Element, text: str, links: int) -> bool:
        if element in inside:
            return True
        if element in around:
            return links < LINK_LIST_SHARE * len(text)
        part = element.part
        if part.links < LINK_LIST_SHARE * part.text or part.held >= max(1.0, SIBLING_SHARE * best_points):
            return True
        return len(text) >= LONG_PARAGRAPH and links < 0.25 * len(text)

    return "\n".join(text for element, text, links in page.blocks if kept(element, text, links))


def extract_main_text(html: Column) -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def article(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return article(html)
