"""Feature bitmasks for the extractor, derived from each block's ancestor tags and names, text and position."""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

from tickloom.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Keywords in an element's class, id or role, grouped by the page section they indicate.
_SECTION_KEYWORDS = {
    "named_menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "named_header": "header masthead topbar",
    "named_footer": "footer foot colophon contentinfo copyright legal",
    "named_sidebar": "sidebar side aside complementary rail widget widgets related recommended popular trending",
    "named_notice": "notice cookie cookies consent gdpr alert dialog modal overlay popup disclaimer",
    "named_advert": "ad ads advert adverts advertisement advertising banner promo sponsor sponsored",
    "named_form": "newsletter subscribe signup login search",
    "named_comment": "comment comments reply replies respond responses discussion",
    "named_sharing": "share sharing social",
    "named_content": "article content entry post story main prose",
}
# Modifier and taxonomy class names, which describe an element's contents or topic rather than its role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:tag|category|has|with|no)-\S+")
# Phrases typical of short notices, and headings that introduce comments or related content.
_NOTICE_PHRASES = re.compile(
    r"©|\b(?:cookies?|privacy policy|terms of (?:use|service)|subscribe|sign (?:in|up)|log in"
    r"|advertisement|sponsored)\b",
    re.IGNORECASE,
)
_CLOSING_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|responses|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|leave a (?:reply|comment)|related(?: articles| posts| stories)?|you may also like",
    re.IGNORECASE,
)

_SECTION_TAGS = (
    "article",
    "main",
    "section",
    "nav",
    "menu",
    "header",
    "footer",
    "aside",
    "form",
    "dialog",
)
_LAYOUT_TAGS = ("ul", "ol", "table", "blockquote", "pre", "figure")
FEATURES = (
    "bias",
    *_SECTION_TAGS,
    *_LAYOUT_TAGS,
    *_SECTION_KEYWORDS,
    *("nested_article", "in_furniture", "in_main_element", "outside_main_element"),
    *("is_paragraph", "is_heading", "is_headline"),
    *(
        "few_words",
        "one_line",
        "many_words",
        "has_link",
        "mostly_links",
        "ends_sentence",
        "notice_phrase",
    ),
    *(
        "in_densest_parent",
        "after_densest_parent",
        "beside_headline",
        "before_headline",
        "after_closing_heading",
    ),
    "follows_sibling",
)
FEATURE_BITS = {name: 1 << i for i, name in enumerate(FEATURES)}

_KEYWORD_BITS = {
    word: FEATURE_BITS[section]
    for section, words in _SECTION_KEYWORDS.items()
    for word in words.split()
}
_NAMED_BOILERPLATE_MASK = (
    sum(FEATURE_BITS[section] for section in _SECTION_KEYWORDS)
    - FEATURE_BITS["named_content"]
)
_BOILERPLATE_MASK = _NAMED_BOILERPLATE_MASK + sum(
    FEATURE_BITS[name]
    for name in (
        "nav",
        "menu",
        "header",
        "footer",
        "aside",
        "form",
        "dialog",
        "nested_article",
    )
)
_HEADER_MASK = FEATURE_BITS["header"] | FEATURE_BITS["named_header"]
_CONTENT_MASK = (
    FEATURE_BITS["article"] | FEATURE_BITS["main"] | FEATURE_BITS["named_content"]
)
_HALVING_DISTANCE = 100


def _compute_name_bits(names: str) -> int:
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", _DESCRIPTIVE_NAME.sub("", names))
    return sum({_KEYWORD_BITS.get(word.lower(), 0) for word in words})


def _compute_text_bits(block: Block) -> int:
    num_words = block.text.count(" ") + 1
    return (
        FEATURE_BITS["bias"]
        | FEATURE_BITS["is_paragraph"] * (block.element.tag == "p")
        | FEATURE_BITS["is_heading"] * (block.element.tag in HEADING_TAGS)
        | FEATURE_BITS["few_words"] * (num_words <= 3)
        | FEATURE_BITS["one_line"] * (num_words <= 12)
        | FEATURE_BITS["many_words"] * (num_words > 30)
        | FEATURE_BITS["has_link"] * (block.linked > 0)
        | FEATURE_BITS["mostly_links"] * (3 * block.linked > 2 * len(block.text))
        | FEATURE_BITS["ends_sentence"] * (block.text[-1] in ".!?…。")
        | FEATURE_BITS["notice_phrase"]
        * (num_words <= 30 and bool(_NOTICE_PHRASES.search(block.text)))
    )


def _find_headline(page: Page) -> int:
    """Return the block index of the longest heading found in the page title, else the first ``h1``, else -1."""
    candidates = [
        (len(block.text) * (block.text in page.title), block.element.tag == "h1", -i)
        for i, block in enumerate(page.blocks)
        if block.element.tag in HEADING_TAGS
    ]
    title_match_length, is_h1, negated_idx = max(candidates, default=(0, False, 0))
    return -negated_idx if title_match_length or is_h1 else -1


def _compute_ancestor_bits(
    page: Page, headline_idx: int, cum_chars: list[int], use_markup: bool
) -> dict[Element | None, int]:
    tags = (*_SECTION_TAGS, *_LAYOUT_TAGS) if use_markup else _LAYOUT_TAGS
    ancestor_bits: dict[Element | None, int] = {None: 0}
    for element in page.elements:
        bits = FEATURE_BITS[element.tag] if element.tag in tags else 0
        has_headline = element.first <= headline_idx < element.end
        if use_markup and element.names and element.tag not in ("html", "body"):
            bits |= _compute_name_bits(element.names)
        if (
            bits & ancestor_bits[element.parent] & FEATURE_BITS["article"]
            and not has_headline
        ):
            bits |= FEATURE_BITS["nested_article"]
        # An element containing the headline and most of the text is a page wrapper, even if named like boilerplate.
        if (
            has_headline
            and 2 * (cum_chars[element.end] - cum_chars[element.first]) > cum_chars[-1]
        ):
            bits &= ~(_NAMED_BOILERPLATE_MASK | FEATURE_BITS["form"])
        ancestor_bits[element] = ancestor_bits[element.parent] | bits
    return ancestor_bits


def _find_container(block: Block) -> Element:
    """Return the block's text container, skipping paragraph-level elements and single-block wrappers."""
    element = block.element
    if element.tag in HEADING_TAGS or element.tag in ("p", "pre", "blockquote", "li"):
        element = element.parent
    while (
        element.end - element.first == 1
        and element.parent
        and element.parent.tag not in ("", "html", "body")
    ):
        element = element.parent
    return element


def _iter_region_features(
    page: Page, headline_idx: int, cum_chars: list[int], use_markup: bool
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(feature, start, end)`` for each feature that applies to a range of blocks.

    ``cum_chars`` holds prefix sums of the block text lengths, excluding links and boilerplate.
    """
    blocks = page.blocks

    def is_closing_heading(block_idx: int) -> bool:
        follows_text = cum_chars[block_idx] > cum_chars[headline_idx + 1]
        return (
            follows_text
            and not blocks[block_idx].linked
            and bool(_CLOSING_HEADING.fullmatch(blocks[block_idx].text))
        )

    closing_idx = next(filter(is_closing_heading, range(len(blocks))), len(blocks))
    yield "after_closing_heading", closing_idx, len(blocks)

    # Down-weight each block by the amount of text between the headline and the block's container.
    density = Counter()
    for i in range(headline_idx + 1, closing_idx):
        container = _find_container(blocks[i])
        distance = (
            max(cum_chars[container.first] - cum_chars[headline_idx + 1], 0)
            if headline_idx >= 0
            else 0
        )
        density[container] += (cum_chars[i + 1] - cum_chars[i]) / (
            1 + distance / _HALVING_DISTANCE
        )
    if density.total():
        densest = max(density, key=density.get)
        yield "in_densest_parent", densest.first, densest.end
        yield "after_densest_parent", densest.end, len(blocks)
        if headline_idx < 0:
            yield "beside_headline", densest.first, densest.end

    if headline_idx >= 0:
        headline_container = blocks[headline_idx].element
        while (
            headline_container.parent
            and cum_chars[headline_container.end] == cum_chars[headline_idx + 1]
        ):
            headline_container = headline_container.parent
        yield "before_headline", 0, headline_idx
        yield "is_headline", headline_idx, headline_idx + 1
        yield "beside_headline", headline_idx, headline_container.end

    def count_chars(element: Element) -> int:
        return cum_chars[element.end] - cum_chars[element.first]

    def starts_at_headline(element: Element) -> bool:
        return (
            0 <= headline_idx < element.end
            and cum_chars[element.first] <= cum_chars[headline_idx + 1]
        )

    # Comments and teasers also use ``article``, so the main one must start at the headline or hold most of the text.
    candidates = [
        element
        for element in page.elements
        if element.tag in ("article", "main") and count_chars(element)
    ]
    candidates = [
        element
        for element in candidates
        if starts_at_headline(element) or 3 * count_chars(element) > 2 * cum_chars[-1]
    ]
    if use_markup and candidates:
        main_element = max(
            candidates,
            key=lambda element: (
                starts_at_headline(element),
                element.tag == "article",
                count_chars(element),
            ),
        )
        start = (
            min(main_element.first, headline_idx)
            if starts_at_headline(main_element)
            else main_element.first
        )
        yield "outside_main_element", 0, start
        yield "in_main_element", start, main_element.end
        yield "outside_main_element", main_element.end, len(blocks)


def extract_block_features(page: Page, use_markup: bool = True) -> list[int]:
    """Return a feature bitmask for each block. If ``use_markup`` is false, ignore semantic tags and names."""
    blocks = page.blocks
    headline_idx = _find_headline(page)
    non_link_chars = [len(block.text) - block.linked for block in blocks]
    ancestor_bits = _compute_ancestor_bits(
        page, headline_idx, [0, *accumulate(non_link_chars)], use_markup
    )
    features = [
        ancestor_bits[block.element] | _compute_text_bits(block) for block in blocks
    ]
    if headline_idx >= 0 and features[headline_idx] & _CONTENT_MASK:
        features[headline_idx] &= ~_HEADER_MASK
    for i, block in enumerate(blocks):
        if features[i] & _BOILERPLATE_MASK:
            features[i] |= FEATURE_BITS["in_furniture"]
            non_link_chars[i] = 0
        if i and _find_container(block) is _find_container(blocks[i - 1]):
            features[i] |= FEATURE_BITS["follows_sibling"]
    for name, start, end in _iter_region_features(
        page, headline_idx, [0, *accumulate(non_link_chars)], use_markup
    ):
        features[start:end] = [
            bits | FEATURE_BITS[name] for bits in features[start:end]
        ]
    return features


def infer_markup_labels(features: list[int]) -> list[bool] | None:
    """Infer a main-text label for each block from semantic markup. Return None if the page has no main element."""
    if not any(bits & FEATURE_BITS["in_main_element"] for bits in features):
        return None
    return [
        bool(bits & FEATURE_BITS["in_main_element"])
        and not bits & FEATURE_BITS["in_furniture"]
        and (
            not bits & FEATURE_BITS["mostly_links"]
            or bool(bits & (FEATURE_BITS["is_heading"] | FEATURE_BITS["is_paragraph"]))
        )
        for bits in features
    ]
