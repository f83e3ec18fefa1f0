"""Parse HTML pages into a flattened forest of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from enum import IntFlag, auto
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Label attribute for training pages: "1" marks main text and "0" excludes a nested element.
LABEL_ATTRIBUTE = "data-main"


class Trait(IntFlag):
    """Bit flags derived from a node's tag and attribute tokens."""

    TEXT = auto()
    PARAGRAPH = auto()
    HEADLINE = auto()
    HEADING = auto()
    LIST = auto()
    TABLE = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FORM = auto()
    FURNITURE = auto()
    HAS_CONTROL = auto()
    CONTENT_TOKEN = auto()
    HEADER_TOKEN = auto()
    FURNITURE_TOKEN = auto()
    COMMENT_TOKEN = auto()


_TAGS_BY_TRAIT = {
    Trait.PARAGRAPH: "blockquote figcaption p pre",
    Trait.HEADLINE: "h1",
    Trait.HEADING: "h2 h3 h4 h5 h6",
    Trait.LIST: "dd dl dt li ol ul",
    Trait.TABLE: "caption table tbody td tfoot th thead tr",
    Trait.ARTICLE: "article",
    Trait.MAIN: "main",
    Trait.HEADER: "header",
    Trait.FORM: "fieldset form",
    Trait.FURNITURE: "aside dialog footer menu nav",
}

# Tokens commonly used in class names, IDs and ARIA roles.
TOKENS_BY_TRAIT = {
    Trait.CONTENT_TOKEN: "article blog body content entry main post prose story text",
    Trait.HEADER_TOKEN: "hdr head header logo masthead top topbar",
    Trait.FURNITURE_TOKEN: (
        "ad ads adsense advert advertisement advertising alert aside banner bottom breadcrumb "
        "breadcrumbs colophon complementary consent contentinfo cookie cookies copyright cta "
        "dialog disclaimer foot footer gdpr legal links login menu modal nav navbar navigation "
        "newsletter notice overlay pager pagination paywall popular popup promo promoted rail "
        "recommended related search share sharing side sidebar signup social sponsor sponsored "
        "subscribe tags teaser toolbar trending widget"
    ),
    Trait.COMMENT_TOKEN: (
        "comment commentlist comments discussion feedback reactions replies reply respond responses"
    ),
}

_TRAIT_BY_TAG = {
    tag: trait.value for trait, tags in _TAGS_BY_TRAIT.items() for tag in tags.split()
}
_TRAIT_BY_TOKEN = {
    token: trait.value
    for trait, tokens in TOKENS_BY_TRAIT.items()
    for token in tokens.split()
}
_BOILERPLATE_TOKEN_MASK = (Trait.FURNITURE_TOKEN | Trait.COMMENT_TOKEN).value
_TEXT = Trait.TEXT.value
_HAS_CONTROL = Trait.HAS_CONTROL.value

# HTML inline (phrasing) elements, void elements, and elements not rendered as text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())

# Open elements implicitly closed by each start tag. Any block tag also closes <p> and <head>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """Text between block tags, with the fractions inside links and inline boilerplate elements."""

    node: int
    text: str
    link_share: float
    marked_share: float
    is_main: bool


@dataclass
class Forest:
    """The nodes of multiple pages in document order. Each page's root is its own parent."""

    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    traits: list[int] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)

    def add(self, parent: int, traits: int) -> int:
        """Append a node and return its index. ``ends`` stores its subtree's exclusive end index."""
        self.parents.append(parent)
        self.traits.append(traits)
        self.ends.append(len(self.parents))
        return len(self.parents) - 1


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse pages in full, tolerating malformed or deeply nested HTML."""
    forest = Forest()
    for page in pages:
        _PageParser(forest).read(page)
    return forest


class _OpenElement(NamedTuple):
    """An open element, its nearest block element (itself or an ancestor) and inherited flags."""

    tag: str
    block_tag: str
    node: int
    in_link: bool = False
    marked: bool = False
    hidden: bool = False
    is_main: bool = False


class _PageParser(HTMLParser):
    def __init__(self, forest: Forest) -> None:
        super().__init__()
        self._forest = forest
        forest.roots.append(forest.add(len(forest.parents), 0))
        self._stack = [_OpenElement("", "", forest.roots[-1])]
        self._depths = defaultdict(list, {"": [0]})
        self._pieces: list[tuple[str, _OpenElement]] = []

    def read(self, page: str) -> None:
        self.feed(page)
        self.close()
        self._close_from(0)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unrecognized sections."""
        return self.parse_bogus_comment(start, report)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._pieces.append((data, self._stack[-1]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self._forest.traits[self._stack[-1].node] |= _HAS_CONTROL
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in _VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if tag not in _INLINE_TAGS or self._stack[depth].node == self._stack[-1].node:
            self._close_from(depth)

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        is_block = (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._depths["svg"]
        )
        while is_block and self._stack[-1].block_tag in (
            "p",
            "head",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            if self._stack[-1].tag in _NON_TEXT_TAGS:
                break
            self._close_from(self._depths[self._stack[-1].block_tag][-1])
        _, block_tag, node, in_link, in_boilerplate, is_hidden, is_main = self._stack[
            -1
        ]

        traits = _get_traits(tag, *map(attributes.get, _NAMING_ATTRIBUTES))
        if is_block and not is_hidden:
            self._end_block()
            block_tag = tag
            node = self._forest.add(node, traits)
        else:
            in_link = in_link or tag == "a"
            in_boilerplate = in_boilerplate or bool(traits & _BOILERPLATE_TOKEN_MASK)
        is_hidden = is_hidden or tag in _NON_TEXT_TAGS
        if attributes:
            is_main = attributes.get(LABEL_ATTRIBUTE, "1" if is_main else "0") == "1"
            hidden_by_attr = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            )
            is_hidden = is_hidden or (
                bool(hidden_by_attr) and tag not in ("html", "body")
            )
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, block_tag, node, in_link, in_boilerplate, is_hidden, is_main
            )
        )

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack[-1]
            if len(self._stack) == 1 or element.node != self._stack[-2].node:
                self._end_block()
                self._forest.ends[element.node] = len(self._forest.parents)
            self._depths[element.tag].pop()
            self._stack.pop()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        raw_text = "".join(fragment for fragment, _ in fragments)
        if text := " ".join(raw_text.split()):
            block = Block(
                self._forest.add(self._stack[-1].node, _TEXT),
                text,
                sum(len(fragment) for fragment, element in fragments if element.in_link)
                / len(raw_text),
                sum(len(fragment) for fragment, element in fragments if element.marked)
                / len(raw_text),
                any(
                    element.is_main
                    for fragment, element in fragments
                    if not fragment.isspace()
                ),
            )
            self._forest.blocks.append(block)


@lru_cache(maxsize=4096)
def _get_traits(tag: str, *names: str | None) -> int:
    traits = _TRAIT_BY_TAG.get(tag, 0)
    custom_tag = tag if "-" in tag else ""
    for token in _TOKEN.findall(" ".join([custom_tag, *filter(None, names)])):
        traits |= _TRAIT_BY_TOKEN.get(token.lower(), 0)
    return traits
