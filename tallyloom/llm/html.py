"""Main text of web pages by text-to-tag ratio.

A page is read once as a stream of parser events and cut into blocks, the runs
of text between block-level tags.  Each block's ratio of text to tags is
smoothed with a Gaussian over its neighbours; blocks above a threshold form the
dense regions.  The element that holds nearly all of the dense text is the
content, and all of its blocks are kept, short ones too, except those that
markup names as something else (menus, adverts, comments, ...).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd mark meter output q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTENT = {"article", "main"}
#: Elements of running text.
PROSE = HEADINGS | set("p pre blockquote li dt dd td th caption figcaption section".split())
#: Elements that never hold a page's own text.
SKIPPED = set(
    "head title script style noscript template nav footer aside button select option textarea label legend iframe "
    "object svg canvas audio video dialog menu".split()
)
SKIPPED_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
#: Words of class names and ids that mark such elements, as a form is, unless they hold most of the page's text.
SKIPPED_NAMES = set(
    "ad ads adv advert advertisement adverts advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices newsletter subscribe signup popup modal overlay sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer header masthead comment comments disqus respond replies social share sharing "
    "related recommended widget toolbar pagination".split()
)
#: Tags whose start ends an open element of the same list, as their end tags may be left out.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"thead", "tbody", "tfoot"}]
REPLIES = set("comment comments disqus respond replies".split())
#: Words beside those that tell of another element, as in "has-sidebar" or "no-comments".
STATES = set("has no with without open closed enabled disabled".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_skipped(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in SKIPPED:
        return True
    if tag in {"html", "body"}:
        return False
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
    words = [{part.lower() for part in _NAME_PARTS.findall(name)} for name in names]
    if any(own & REPLIES and not own & STATES for own in words):
        return True
    if tag in CONTENT:
        return False
    if (attrs.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in attrs:
        return True
    return attrs.get("aria-hidden") == "true" or bool(re.search(r"display\s*:\s*none", attrs.get("style") or "", re.I))


def _is_marked(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in CONTENT | {"html", "body"}:
        return False
    names = _NAME_PARTS.findall(f"{attrs.get('class') or ''} {attrs.get('id') or ''}")
    return tag == "form" or any(name.lower() in SKIPPED_NAMES for name in names)


class _Element:
    __slots__ = (
        "tag", "parent", "depth", "skipped", "header", "content", "heading", "prose", "marked",
        "text", "article", "own", "dense",
    )

    def __init__(self, tag: str, parent: _Element | None, skipped: bool = False, marked: bool = False):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        #: What this element or one around it is.
        self.skipped = skipped or bool(parent and parent.skipped)
        self.header = tag == "header" or bool(parent and parent.header)
        self.content = tag in CONTENT or bool(parent and parent.content)
        self.heading = tag in HEADINGS or bool(parent and parent.heading)
        #: Whether the innermost block-level element is one of running text.
        self.prose = parent.prose if parent and tag in INLINE else tag in PROSE
        #: Innermost element, from this one outwards, that is marked as something else.
        self.marked = self if marked else parent and parent.marked
        #: Characters outside links: all, those in articles within, and of the text not in another
        #: marked element within, all and those in any article.
        self.text, self.article, self.own = 0, 0, (0, 0)
        #: Characters in dense regions.
        self.dense = 0.0


class _Blocks(HTMLParser):
    """Collects ``(text, tags, characters in links, element)`` per block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.top = _Element("", None)
        #: All elements, each after the one around it, and how many of each tag are open.
        self.elements = [self.top]
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[str, int, int, _Element]] = []
        self.pieces: list[str] = []
        self.tags = self.linked = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.tags, self.linked, self.top))
            self.tags = 0
        self.pieces.clear()
        self.linked = 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def pop(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies in between."""
        if not any(self.open[tag] for tag in tags):
            return
        element = self.top
        while element.tag not in tags:
            if element.tag in within:
                return
            element = element.parent
        while self.top is not element.parent:
            self.open[self.top.tag] -= 1
            self.top = self.top.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in INLINE:
            self.links += tag == "a"
            self.pieces.append(" " if tag == "br" else "")
            if tag in VOID or tag == "a":
                return
        else:
            self.end_block()
            self.pop({"p"}, {"div", "article", "section", "td", "th", "li", "body", "main", "blockquote"})
            for group in SIBLINGS:
                if tag in group:
                    self.pop(group, {"ul", "ol", "dl", "table", "menu"})
            if tag in VOID:
                return
        found = dict(attrs)
        outside = tag == "header" and not self.top.content
        self.top = _Element(tag, self.top, outside or _is_skipped(tag, found), _is_marked(tag, found))
        self.elements.append(self.top)
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in INLINE:
            if self.top.tag == tag:
                self.pop({tag}, set())
        else:
            self.end_block()
            self.pop({tag}, set() if tag in CONTENT | {"body", "html"} else CONTENT | {"body"})

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if self.links:
            self.linked += len(data)


def _smoothed(values: list[float], sigma: float) -> list[float]:
    reach = math.ceil(3 * sigma)
    kernel = [math.exp(-(k * k) / (2 * sigma * sigma)) for k in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        near = [(kernel[j - i + reach], values[j]) for j in range(max(0, i - reach), min(len(values), i + reach + 1))]
        out.append(sum(w * v for w, v in near) / sum(w for w, _ in near))
    return out


def _without_marked(blocks: list, elements: list[_Element]) -> list:
    """The blocks outside elements that are marked as something else.

    A name may also tell of a part or state of the page ("has-sidebar"), and a
    form may wrap the whole page, so an element is kept if it holds most of the
    text in articles or, without an article in it, nine tenths of all text.
    """
    free, marked = (0, 0), {}
    for text, _, linked, element in blocks:
        size, outer = len(text) - linked, element.marked
        element.text += size
        own = outer.own if outer else free
        own = (own[0] + size, own[1] + size * element.content)
        if outer:
            outer.own = own
        else:
            free = own
        while outer and outer not in marked:
            marked[outer] = True
            outer = outer.parent.marked
    for element in reversed(elements[1:]):
        element.parent.text += element.text
        element.parent.article += element.text if element.tag in CONTENT else element.article
    kept = {None}
    # An element comes before those in it: it has at least their text, and on a tie it is less deep.
    for element in sorted(marked, key=lambda e: (-e.text, e.depth)):
        most = element.article >= free[1] if element.article else element.text >= 9 * free[0]
        if element.parent.marked in kept and element.text and most:
            kept.add(element)
            free = (free[0] + element.own[0], free[1] + element.own[1])
    return [block for block in blocks if block[3].marked in kept]


def main_text(html: str | None, sigma: float = 1.0, share: float = 0.9) -> str:
    """The article of one page, a line per block; empty if there is none.

    ``sigma`` is the smoothing width in blocks, ``share`` the part of the dense
    text that the content element must hold.
    """
    if not html:
        return ""
    page = _Blocks()
    page.feed(html)
    page.close()
    own = [b for b in page.blocks if not b[3].skipped and (not b[3].header or b[3].heading)]
    own = _without_marked(own, page.elements)
    if not own:
        return ""
    ratios = _smoothed([(len(text) - linked) / max(1, tags) for text, tags, linked, _ in own], sigma)
    mean = sum(ratios) / len(ratios)
    threshold = min(math.sqrt(sum((r - mean) ** 2 for r in ratios) / len(ratios)), max(ratios))
    for (text, _, linked, element), ratio in zip(own, ratios):
        if ratio >= threshold:
            element.dense += len(text) - linked + 1e-9
    for element in reversed(page.elements[1:]):
        element.parent.dense += element.dense
    content = _content_element(own, page.elements, share)
    within = {content}
    for element in page.elements:
        if element.parent in within:
            within.add(element)
    named = content.tag in CONTENT
    kept = [
        text
        for (text, _, linked, element), ratio in zip(own, ratios)
        if element in within and (named or ratio >= threshold or linked < 0.8 * len(text))
    ]
    return "\n".join(kept)


def _content_element(blocks: list, elements: list[_Element], share: float) -> _Element:
    """The innermost element with enough dense text, or the article or main element around it."""
    root, *inner = elements
    wide = (e for e in inner if e.dense >= share * root.dense and e.tag not in HEADINGS | {"p"} | INLINE)
    best = max(wide, key=lambda e: e.depth, default=root)
    outer = best
    while outer and outer.tag not in CONTENT:
        outer = outer.parent
    return outer or _widened(best, blocks, elements)


def _widened(content: _Element, blocks: list, elements: list[_Element]) -> _Element:
    """The outermost element around ``content`` that adds mostly headings, paragraphs and the like to it."""
    around, element = {}, content
    while element:
        around[element] = [0, 0]
        element = element.parent
    nearest: dict[_Element, _Element] = {}
    for element in elements:
        nearest[element] = element if element in around else nearest[element.parent]
    for text, _, linked, element in blocks:
        if linked < 0.8 * len(text):
            sums = around[nearest[element]]
            sums[0] += len(text)
            sums[1] += len(text) * element.prose
    best, *outer = around
    for element in outer:
        added, prose = around[element]
        if 2 * prose < added:
            break
        best = element
    return best


def extract_main_text(html: Column) -> Column:
    """Main text of an HTML column; null and pages without text give an empty string."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text, na_action=None)

    return extract(html)
