"""Parse an HTML page into the leaf blocks of its DOM in linear time, even when the markup is malformed."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# Tags grouped by their effect on text flow.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, innermost first, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning blocks ``[first, end)``. ``names`` concatenates its class, id, role and itemprop values."""

    tag: str
    parent: "Element | None"
    first: int
    names: str = ""
    unshown: bool = False
    end: int = 0


@dataclass(slots=True)
class Block:
    """A run of text uninterrupted by block-level tags. ``linked`` is the number of characters inside links."""

    text: str
    linked: int
    element: Element


@dataclass(slots=True)
class Page:
    """A parsed page. ``elements`` lists the block-level elements in pre-order."""

    title: str = ""
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text
    )


def _normalize_whitespace(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


class _PageParser:
    def __init__(self) -> None:
        self.page = Page(elements=[Element("", None, 0)])
        self.block_level = self.page.elements[0]
        self.open = [self.block_level]
        self.depths = defaultdict(list)
        self.parts, self.linked_parts = [], []
        self.in_link = self.after_break = False

    def text(self, text: str) -> None:
        if text and not self.open[-1].unshown:
            self.parts.append(_decode_entities(text))
            self.after_break &= text.isspace()
            if self.in_link:
                self.linked_parts.append(self.parts[-1])

    def end_block(self) -> None:
        if self.parts and (text := _normalize_whitespace(self.parts)):
            self.page.blocks.append(
                Block(
                    text,
                    len(_normalize_whitespace(self.linked_parts)),
                    self.block_level,
                )
            )
        self.parts, self.linked_parts = [], []

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            del self.depths[element.tag][-1:]
            self.in_link &= element.tag != "a"
            if element is self.block_level:
                self.end_block()
                element.end, self.block_level = len(self.page.blocks), element.parent

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.block_level.tag == implied_end_tag:
                    self.end_tag(implied_end_tag)
            self.end_block()
        if tag == "br":
            if self.after_break:
                self.end_block()
            self.parts.append(" ")
            self.after_break = True
        if tag in _VOID_TAGS or (tag == "svg" and raw_attributes.endswith("/")):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        element = Element(tag, self.block_level, len(self.page.blocks))
        element.unshown = self.open[-1].unshown or is_hidden or tag in _HIDDEN_TAGS
        self.depths[tag].append(len(self.open))
        self.open.append(element)
        self.in_link |= tag == "a" and "href" in attributes
        if tag in _BLOCK_TAGS:
            element.names = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
            )
            self.page.elements.append(element)
            self.block_level = element

    def end_tag(self, tag: str) -> None:
        """Close the innermost matching element, ignoring unmatched end tags and inline ones across block boundaries."""
        if tag in HEADING_TAGS and self.block_level.tag in HEADING_TAGS:
            tag = self.block_level.tag
        self.in_link &= tag != "a"
        if self.depths[tag]:
            element = self.open[self.depths[tag][-1]]
            if (
                tag in _BLOCK_TAGS
                or element.unshown
                or element.parent is self.block_level
            ):
                self.close_to(self.depths[tag][-1])


def parse_page(source: str) -> Page:
    """Parse HTML into visible text blocks, decoding entities and collapsing whitespace.

    A single ``<br>`` becomes a space, and two in a row end the block. Scripts, styles, comments, form controls and
    hidden elements produce no text.
    """
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(source, position):
        parser.text(source[position : markup.start()])
        closing_slash, tag, raw_attributes = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if closing_slash:
            parser.end_tag(tag)
        elif tag in _RAW_TEXT_TAGS:
            start = position
            position = _RAW_TEXT_ENDS[tag].search(source, position).start()
            if tag == "title" and not parser.page.title:
                parser.page.title = _normalize_whitespace(
                    [_decode_entities(source[start:position])]
                )
        elif tag:
            parser.start_tag(tag, raw_attributes)
    parser.text(source[position:])
    parser.close_to(0)
    return parser.page
