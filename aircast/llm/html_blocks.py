"""Blocks of text in a raw web page, with what their surroundings say about them."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from html import unescape

# Comments, declarations, and start and end tags, also unfinished ones.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)(?:>|\Z)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is text up to their end tag, whatever it looks like.
_RAW = frozenset("script style title textarea noscript xmp iframe noembed noframes".split())

# Elements whose content is never text of the page.
_DROPPED = _RAW | frozenset("head template select button svg math canvas object audio video map datalist".split())

# Elements that begin and end a block of text.
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
                    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
                    "tfoot th thead tr ul".split())

# Open elements that a start tag ends.
_ENDS = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "td", "th", "tr"}, "td": {"p", "td", "th"},
         "th": {"p", "td", "th"}, "body": {"head"}}

# Words in class, id and role that mark what isn't the page's own text.
_ASIDE_WORDS = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices notification alert popup modal dialog overlay newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar aside complementary widget widgets related recommended recommendations share sharing social footer contentinfo "
    "topbar toolbar pagination pager comment comments disqus replies respond search copyright hidden".split())
_HEADER_WORDS = frozenset(("header", "masthead"))
_TEXT_WORDS = frozenset("article content main entry post story prose body text".split())
# Beginnings of names that speak of something elsewhere on the page.
_ELSEWHERE = ("has-", "no-", "with-", "without-")

# What the surroundings of a block are worth: inside the article, named as text, unmarked on a
# page with an article, in a form, in the page's header, beside it.
ARTICLE, NAMED_TEXT, OUTSIDE, FORM, HEADER, BESIDE = 5.0, 3.0, -2.0, -4.0, -5.0, -7.0

TEXT_FEATURES = ("links", "words", "sentence", "heading", "item")


@dataclass
class Block:
    """Text of one block; ``place`` numbers the element that holds it, ``worth`` rates its surroundings."""

    text: str
    tag: str
    place: int
    worth: float
    linked: float

    def features(self) -> list[float]:
        """Dense features of the text alone, in the order of ``TEXT_FEATURES``."""
        return [self.linked, math.log1p(self.text.count(" ") + 1), float(self.text[-1] in ".!?:;\"»”…"), float(self.tag in ("h1", "h2", "h3")),
                float(self.tag == "li")]


@dataclass
class _Open:
    """An element that hasn't ended yet."""

    tag: str
    place: int
    worth: float = 0.0
    fixed: bool = False
    dropped: bool = False


@dataclass
class PageBlocks:
    """All blocks of a page in order, and the parent of every element that can hold some."""

    blocks: list[Block] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [-1])


def _surroundings(tag: str, attributes: str, outer: _Open) -> tuple[float, bool]:
    """Worth of an element's inside, and whether inner elements can't raise it again."""
    if outer.fixed:
        return outer.worth, True
    found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)} if attributes else {}
    names = " ".join(found.get(a, "") for a in ("class", "id", "role", "itemprop")).split() if tag not in ("html", "body") else ()
    parts = {p.lower() for n in names if not n.startswith(_ELSEWHERE) for p in _NAME_PARTS.findall(n)}
    inside = outer.worth > 0
    if (tag in ("nav", "aside", "footer", "menu", "dialog", "search") or not _ASIDE_WORDS.isdisjoint(parts) or "hidden" in found
            or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")):
        return BESIDE, True
    if tag == "form":
        return FORM, False
    if not inside and (tag == "header" or not _HEADER_WORDS.isdisjoint(parts)) and _TEXT_WORDS.isdisjoint(parts):
        return HEADER, False
    if tag in ("article", "main") or "articleBody" in names:
        return ARTICLE, False
    # Some sites put the whole page into one form.
    if not _TEXT_WORDS.isdisjoint(parts) and outer.worth != HEADER:
        return max(outer.worth, NAMED_TEXT), False
    return outer.worth, False


def read_blocks(html: str) -> PageBlocks:
    """Cut a page into blocks of text; white space in a block becomes one space.

    Missing end tags, unfinished tags and stray end tags are taken as browsers
    take them, in the common cases.
    """
    page = PageBlocks()
    stack = [_Open("", 0)]
    pieces: list[str] = []
    linked = total = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked, total
        text = " ".join("".join(pieces).split())
        if text:
            page.blocks.append(Block(text, stack[-1].tag, stack[-1].place, stack[-1].worth, linked / max(1, total)))
        pieces.clear()
        linked = total = 0

    at = 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        start = found.start() if found else len(html)
        if start > at and not stack[-1].dropped:
            piece = html[at:start]
            piece = unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            total += len(piece)
            linked += len(piece) if in_link else 0
        if not found:
            break
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag in _RAW and not closing:
            end = re.compile(f"</{tag}(?=[\\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        elif tag in _BLOCKS or tag in _DROPPED:
            if tag in _BLOCKS:
                end_block()
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
                if depth:
                    del stack[depth:]
            elif tag != "hr":
                ends = _ENDS.get(tag, {"p", "head"} if tag in _BLOCKS else ())
                while stack[-1].tag in ends:
                    stack.pop()
                worth, fixed = _surroundings(tag, found[3], stack[-1])
                page.parents.append(stack[-1].place)
                stack.append(_Open(tag, len(page.parents) - 1, worth, fixed, stack[-1].dropped or tag in _DROPPED))
    end_block()
    if any(b.worth == ARTICLE for b in page.blocks):
        for block in page.blocks:
            block.worth = block.worth or OUTSIDE
    return page
