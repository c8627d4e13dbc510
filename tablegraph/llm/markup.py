"""Parse HTML into text blocks, each keyed by the DOM path of its enclosing block elements.

A role is the hash of such a path. A given element of a site's template has the same role on every
page of that site, which makes pages comparable.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh64_intdigest

ROOT = 0

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Boilerplate hints, weakest to strongest: none, a layout element (which may still wrap the
# article), boilerplate according to its class, id or role attribute, and boilerplate by tag.
NO_HINT, LAYOUT, NAMED, TAGGED = range(4)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate, grouped by hint.
_HINT_WORDS = {
    NAMED: frozenset(
        "ad ads advert advertisement adverts comment comments consent contentinfo cookie cookies"
        " footer newsletter notice promo related replies sponsor sponsored subscribe".split()
    ),
    LAYOUT: frozenset(
        "banner breadcrumb breadcrumbs complementary masthead menu modal nav navbar navigation"
        " pagination popup share sharing sidebar social widget".split()
    ),
}

# Generic position and structure words. A name containing an unknown word, such as "related-work",
# produces no hint.
_NEUTRAL_WORDS = frozenset(
    "area articles bar block body bottom box buttons container form icons inline item left links"
    " list main page panel post posts primary reader right section site slot text thread top unit"
    " user wrap wrapper".split()
)
_KNOWN_WORDS = _NEUTRAL_WORDS.union(*_HINT_WORDS.values())

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


class Element(NamedTuple):
    """A block-level element. Its ``hint`` is not inherited from its ancestors."""

    role: int
    parent: int
    tag: str
    hint: int


class Block(NamedTuple):
    """A text block, with its element's ``role`` and the number of characters outside links."""

    role: int
    text: str
    prose_chars: int


@dataclass
class Page:
    """A parsed page: elements by role in first-seen order, role counts, and text blocks."""

    elements: dict[int, Element] = field(default_factory=dict)
    counts: Counter[int] = field(default_factory=Counter)
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse any string as HTML in linear time, tolerating missing and unmatched tags.

    Only content that is not rendered as text is dropped: scripts, styles, controls and hidden
    elements.
    """
    parser, position = _PageParser(), 0
    while match := _MARKUP_PATTERN.search(source, position):
        if match.start() > position:
            parser.add_text(source[position : match.start()])
        is_end_tag, tag, attributes = match.groups()
        position = match.end()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
        else:
            parser.open(tag, attributes)
    parser.add_text(source[position:])
    parser.end_block()
    return parser.page


def signed_hash(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(errors="replace"), seed & (1 << 64) - 1) - (
        1 << 63
    )


@lru_cache(maxsize=4096)
def _describe(tag: str, attributes: str, in_article: bool) -> tuple[str, int, bool]:
    """Return an element's signature among its siblings, its hint, and whether it is hidden."""
    attrs = {
        m[1].lower(): m[2] or m[3] or m[4] or ""
        for m in _ATTRIBUTE_PATTERN.finditer(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    # A header inside an article holds the headline, whereas a page header holds the site name.
    is_boilerplate_tag = tag in _BOILERPLATE_TAGS or tag == "header" and not in_article
    hints = [TAGGED if is_boilerplate_tag else LAYOUT if tag == "form" else NO_HINT]
    for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split():
        if _KNOWN_WORDS.issuperset(parts := re.findall(r"[a-z]+", name)):
            hints += [
                hint for hint, words in _HINT_WORDS.items() if words.intersection(parts)
            ]
        if name in ("header", "site-header", "page-header") and not in_article:
            hints.append(NAMED)
    display_none = re.search(r"display\s*:\s*none", attrs.get("style", ""))
    is_hidden = tag in _NON_PROSE_TAGS or "hidden" in attrs or bool(display_none)
    return re.sub(r"\d{2,}", "", " ".join([tag, *names.split()])), max(hints), is_hidden


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    unseen: bool
    in_article: bool


class _PageParser:
    def __init__(self) -> None:
        root = Element(ROOT, ROOT, "", NO_HINT)
        self.page = Page({ROOT: root}, Counter({ROOT: 1}))
        self._stack = [_OpenElement("", root, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(text := html.unescape(text))
            self._link_chars += len(text) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                prose_chars = max(0, len(text) - self._link_chars)
                self.page.blocks.append(
                    Block(self._stack[-1].element.role, text, prose_chars)
                )
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.end_block()
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            if self._open_tags["p"] and self._stack[-1].element.tag == "p":
                self.close("p")
            while self._stack[-1].element.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._stack[-1].element.tag)
        elif attributes.endswith("/"):
            return
        elif tag == "a":
            self.close("a")
        parent = self._stack[-1]
        signature, hint, is_hidden = _describe(tag, attributes, parent.in_article)
        element = parent.element
        if is_block:
            role = signed_hash(signature, element.role)
            element = self.page.elements.setdefault(
                role, Element(role, element.role, tag, hint)
            )
            self.page.counts[role] += 1
        in_article = parent.in_article or tag in ("article", "main")
        self._stack.append(
            _OpenElement(tag, element, parent.unseen or is_hidden, in_article)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_block()
        if not self._open_tags[tag]:
            return
        if tag not in _BLOCK_TAGS and self._stack[-1].tag in _BLOCK_TAGS:
            return
        while True:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return
