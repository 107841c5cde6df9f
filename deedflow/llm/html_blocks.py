"""Segmentation of a web page into blocks of visible text, annotated with features from the markup."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

from deedflow.llm import html_marks
from deedflow.llm.html_marks import (
    CAPTION,
    STRONG_MARKERS,
    INNER_HEADER,
    MARKER_IDS,
    NO_MARK,
    get_strongest_marker,
)

BLOCK_SCHEMA = (
    "struct<text: string, place: int, mark: int, firm: boolean, heading: int, link_share: float, family_share: float, "
    "distance: int, sibling: int>"
)

# Block locations. If the markup identifies the main content, a block is either in the CONTENT or OUTSIDE it. Otherwise
# it is NEAR or AWAY from the page's title or longest text.
OUTSIDE, AWAY, NEAR, CONTENT = range(4)

# HTML tags, grouped by how they affect text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_GROUPING_TAGS = frozenset("blockquote dl ol table tbody tfoot thead tr ul".split())
_TABLE_HEADER_TAGS = frozenset("th thead tr".split())
_WRAPPER_TAGS = frozenset("article div form section".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes and the elements that limit the scope of that rule.
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, ()),
    "li": ({"li"}, ("ul", "ol", "menu")),
    "dd": ({"dd", "dt"}, ("dl",)),
    "dt": ({"dd", "dt"}, ("dl",)),
    "td": ({"td", "th"}, ("table",)),
    "th": ({"td", "th"}, ("table",)),
    "tr": ({"tr"}, ("table",)),
}

# Markers that also appear on page-level wrappers (e.g. "content-sidebar-wrap"), and keywords for the main content.
_LAYOUT_MARKERS = (" form", " side", " sidebar")
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Headings of comment sections and related-article lists, in English, German, French and Spanish.
_APPENDIX_CAPTION_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|you (?:may|might) also like|kommentare?|ähnliche artikel|commentaires?|articles similaires|comentarios?"
    r"|artículos relacionados)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
# Ad labels, in the same languages.
_AD_CAPTION_PATTERN = re.compile(
    "advertisement|sponsored(?: content)?|anzeige|publicité|publicidad", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TRUNCATED_TAG_PATTERN = re.compile(r"</?[A-Za-z][^<>]*+\Z")

_IN_MAIN, _IN_ARTICLE = 1, 2


@dataclass(eq=False)
class _Element:
    tag: str
    box: "_Element | None"
    depth: int = 0
    # The number of elements opened so far at this element's start and at its end.
    opened: int = 0
    closed: float = math.inf
    family: "_Element | None" = None
    unseen: bool = False
    linked: bool = False
    in_code: bool = False
    region: int = 0
    article: "_Element | None" = None
    mark: str = NO_MARK
    # The element's id, if that is the only source of its marker. It may just be a slug of the heading text.
    slug: str = ""
    heads_content: bool = False
    may_be_layout: bool = False
    has_content: bool = False
    has_title: bool = False
    has_main: bool = False
    plain_chars: int = 0

    @property
    def furniture(self) -> bool:
        return self.mark in STRONG_MARKERS


@dataclass(eq=False)
class _Block:
    text: str
    link_share: float
    box: _Element
    mark: str

    @property
    def plain_chars(self) -> int:
        return round(len(self.text) * (1 - self.link_share))


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements like a browser. An element's ``box`` is its nearest block-level ancestor."""

    def __init__(self) -> None:
        super().__init__()
        self.boxes = [_Element("html", None)]
        self.blocks: list[_Block] = []
        self._open = self.boxes[:]
        self._places = {}
        self._begun = 0
        self._pieces = []
        self._linked_chars = 0
        self._inline_marks = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
        if tag in _BLOCK_TAGS and tag != "br" and (stack_index := self._innermost("p")):
            if self._open[stack_index].unseen == self._open[-1].unseen:
                self._close_from(stack_index)
        if tag in _IMPLICIT_CLOSE_RULES:
            close_index, scope_index = (
                max(map(self._innermost, tags), default=0)
                for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            if close_index > scope_index:
                self._close_from(close_index)
        if tag not in _VOID_TAGS:
            self._places.setdefault(tag, []).append(len(self._open))
            self._open.append(
                self._new_element(tag, {name: value or "" for name, value in attrs})
            )

    def handle_endtag(self, tag: str) -> None:
        if stack_index := self._innermost(tag):
            self._close_from(stack_index)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if visible_chars := len(data.strip()):
                self._linked_chars += self._open[-1].linked and visible_chars
                self._inline_marks.add(
                    NO_MARK
                    if self._open[-1].tag in _BLOCK_TAGS
                    else self._open[-1].mark
                )

    def close(self) -> None:
        super().close()
        self._end_block()

    def _new_element(self, tag: str, attributes: dict[str, str]) -> _Element:
        if tag in _HEADING_TAGS:
            # Ignore heading ids, which are usually generated from the heading text.
            attributes.pop("id", None)
        parent, box = self._open[-1], self._box()
        # Inside code listings, classes such as "comment" are for syntax highlighting.
        in_code = parent.in_code and tag not in _BLOCK_TAGS
        words = set() if in_code else html_marks.extract_attribute_words(attributes)
        self._begun += 1
        element = _Element(tag, box, box.depth + 1, self._begun)
        element.linked = parent.linked or tag == "a" and "href" in attributes
        element.in_code = in_code or tag in ("code", "pre")
        element.article = parent.article or (element if tag == "article" else None)
        _annotate_element(element, parent, words, attributes)
        element.family = (
            element
            if element.mark
            else box.family if box.tag in _GROUPING_TAGS else box
        )
        is_main = (
            tag == "main"
            or tag != "body"
            and "header" not in words
            and not words.isdisjoint(_CONTENT_KEYWORDS)
        )
        element.has_content = is_main or tag == "article"
        element.region = max(
            parent.region, _IN_ARTICLE * (tag == "article"), _IN_MAIN * is_main
        )
        hidden = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        element.unseen = bool(parent.unseen or hidden or tag in _NON_TEXT_TAGS)
        if tag in _BLOCK_TAGS:
            element.has_title = tag == "h1"
            element.has_main = (
                tag == "main" or tag == "h1" and element.region == _IN_ARTICLE
            )
            self.boxes.append(element)
        return element

    def _box(self) -> _Element:
        return (
            self._open[-1] if self._open[-1].tag in _BLOCK_TAGS else self._open[-1].box
        )

    def _innermost(self, tag: str) -> int:
        stack_indices = self._places.get(tag)
        return stack_indices[-1] if stack_indices else 0

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self._end_block()
            self._open[-1].closed = self._begun
            self._places[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            # Inline markers apply to a block only if they cover all of its text.
            box = self._box()
            marker = (
                NO_MARK if NO_MARK in self._inline_marks else min(self._inline_marks)
            )
            self.blocks.append(
                _Block(text, min(self._linked_chars / len(text), 1.0), box, marker)
            )
            if (
                box.tag in _HEADING_TAGS
                and box.box.slug
                and html_marks.split_identifiers(box.box.slug)
                == html_marks.split_identifiers(text)
            ):
                box.box.mark = NO_MARK
        self._pieces, self._linked_chars, self._inline_marks = [], 0, set()


def _annotate_element(
    element: _Element, parent: _Element, words: set[str], attributes: dict[str, str]
) -> None:
    """Set the element's marker from its tag and attributes. Table, heading and content headers are not page headers."""
    tag, markers = element.tag, html_marks.get_markers(element.tag, words)
    if "aria-label" in attributes and _APPENDIX_CAPTION_PATTERN.fullmatch(
        attributes["aria-label"]
    ):
        markers.append(CAPTION)
    if markers and all(marker.endswith(" header") for marker in markers):
        element.heads_content = parent.region == _IN_ARTICLE or not words.isdisjoint(
            _CONTENT_KEYWORDS - {"main"}
        )
        if (
            element.heads_content
            or tag in _HEADING_TAGS
            or element.box.tag in _HEADING_TAGS
            or tag in _TABLE_HEADER_TAGS
        ):
            markers = []
        elif parent.region:
            markers = [INNER_HEADER]
    if markers and tag not in ("html", "body", "main"):
        element.mark = get_strongest_marker(*markers)
        element.may_be_layout = tag in _WRAPPER_TAGS and all(
            marker.endswith(_LAYOUT_MARKERS) for marker in markers
        )
        if (
            element.mark.startswith("part")
            and "id" in attributes
            and words == html_marks.split_identifiers(attributes["id"])
        ):
            element.slug = attributes["id"]
    if parent.mark and parent.tag not in _BLOCK_TAGS:
        element.mark = get_strongest_marker(element.mark, parent.mark)


def page_blocks(html: str) -> list[tuple]:
    """Parse a page into its text blocks, in document order, as tuples matching ``BLOCK_SCHEMA``.

    ``mark`` is the id of the strongest marker on the block's enclosing elements. ``heading`` is 2 for a title, 1 for
    other headings and 0 otherwise. A family is a group of blocks with the same parent, ignoring list and table
    containers. ``family_share`` is the family's fraction of the page's non-link text, and ``sibling`` is the index of
    the previous block in the family, or -1. ``distance`` is the DOM tree distance from the previous block, capped at 8.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects those it does not recognize.
    parser.feed(_TRUNCATED_TAG_PATTERN.sub("", html).replace("<![", "<!-["))
    parser.close()
    family_chars = Counter()
    for block in parser.blocks:
        block.box.plain_chars += block.plain_chars
        family_chars[block.box.family] += block.plain_chars
    total_chars = max(family_chars.total(), 1)

    rows = []
    last_in_family = {}
    prev_box = parser.boxes[0]
    for index, (block, location) in enumerate(
        zip(parser.blocks, _places(parser, total_chars))
    ):
        box = block.box
        markup_features = (
            location,
            MARKER_IDS[block.mark],
            block.mark in STRONG_MARKERS,
        )
        shape_features = (
            (box.tag in _HEADING_TAGS) + (box.tag == "h1"),
            block.link_share,
            family_chars[box.family] / total_chars,
        )
        rows.append(
            (
                block.text,
                *markup_features,
                *shape_features,
                _tree_distance(prev_box, box),
                last_in_family.get(box.family, -1),
            )
        )
        last_in_family[box.family], prev_box = index, box
    return rows


def _places(parser: _BlockParser, total_chars: int) -> list[int]:
    """Finalize the blocks' markers in place and return the location of each block."""
    _propagate_markers(parser.boxes, total_chars)
    captioned_blocks = _find_captioned_boilerplate(parser.blocks)
    for block in parser.blocks:
        block.mark = (
            CAPTION
            if block in captioned_blocks
            else get_strongest_marker(block.box.mark, block.mark)
        )
    candidates = [block for block in parser.blocks if block.mark not in STRONG_MARKERS]

    if content_blocks := _find_main_content_blocks(parser.blocks, candidates):
        return [
            CONTENT if block in content_blocks else OUTSIDE for block in parser.blocks
        ]
    content_subtree = (
        _find_content_subtree(candidates, parser.boxes) if candidates else ()
    )
    return [
        NEAR if block.box in content_subtree or block.box.region else AWAY
        for block in parser.blocks
    ]


def _propagate_markers(boxes: list[_Element], total_chars: int) -> None:
    """Propagate markers to descendants. Wrappers around the main content lose their marker, whatever their name."""
    root, *descendants = boxes
    for box in reversed(descendants):
        wraps_main = box.has_main or box.has_title and 2 * box.plain_chars > total_chars
        if wraps_main and box.tag in _WRAPPER_TAGS:
            box.mark = NO_MARK
        if not box.furniture:
            box.box.plain_chars += box.plain_chars
            box.box.has_content |= box.has_content and box.plain_chars > 0
            box.box.has_title |= box.has_title
            box.box.has_main |= box.has_main

    layouts = (
        box
        for box in descendants
        if box.furniture and box.may_be_layout and box.has_content
    )
    layout = max(layouts, key=lambda box: box.plain_chars, default=None)
    if (
        layout
        and layout.plain_chars > root.plain_chars
        and not (root.has_content or root.has_title)
    ):
        layout.mark = NO_MARK
        for box in _iter_ancestors(layout):
            box.plain_chars += layout.plain_chars
    for box in descendants:
        box.mark = get_strongest_marker(box.mark, box.box.mark)


def _find_captioned_boilerplate(blocks: list[_Block]) -> set[_Block]:
    """Return ad labels, plus headings such as "3 Comments" and all blocks that follow them within the same parent.

    A section followed in that parent by a regular heading of equal or higher rank is treated as part of the article.
    """
    boilerplate, appendix = set(), []
    for block in blocks:
        box = block.box
        is_caption = (
            box.tag in _HEADING_TAGS
            and box.tag != "h1"
            and _APPENDIX_CAPTION_PATTERN.fullmatch(block.text)
        )
        if appendix and not _contains(appendix[0].box.box, box):
            boilerplate.update(appendix)
            appendix = []
        if (
            appendix
            and box.tag in _HEADING_TAGS
            and box.tag <= appendix[0].box.tag
            and not (is_caption or box.furniture)
        ):
            appendix = []
        if appendix or is_caption:
            appendix.append(block)
        if box.tag in ("div", "p") and _AD_CAPTION_PATTERN.fullmatch(block.text):
            boilerplate.add(block)
    return boilerplate.union(appendix)


def _find_main_content_blocks(
    blocks: list[_Block], candidates: list[_Block]
) -> set[_Block]:
    """Return the blocks in the page's article region, falling back to its main region, along with their title.

    A region without the title qualifies only if it contains more text than leads up to it. Text after the region, such
    as reader comments, never counts against it.
    """
    for region in (_IN_ARTICLE, _IN_MAIN):
        region_candidates = [
            block for block in candidates if block.box.region >= region
        ]
        region_blocks = {block for block in blocks if block.box.region >= region}
        if titled_articles := {
            block.box.article for block in region_candidates if block.box.tag == "h1"
        }:
            # If an article has both the title and a body, the other articles are teasers or comments.
            has_body = any(
                block.box.article in titled_articles
                and block.box.tag not in _HEADING_TAGS
                for block in region_candidates
            )
            if has_body and region == _IN_ARTICLE:
                return {
                    block
                    for block in region_blocks
                    if block.box.article in titled_articles
                }
            return region_blocks
        start_indices = (
            i
            for i, block in enumerate(candidates)
            if block.box.tag == "h1" or 0 < block.box.region < region
        )
        leading_blocks = list(
            takewhile(
                lambda block: block not in region_blocks,
                candidates[next(start_indices, 0) :],
            )
        )
        if _count_non_link_chars(region_candidates) > _count_non_link_chars(
            leading_blocks
        ):
            titles = [
                block
                for block in leading_blocks
                if block.box.tag == "h1" and block.plain_chars
            ][-1:]
            return region_blocks.union(
                title
                for title in titles
                if _is_title_of(title.box, region_candidates[0].box)
            )
    return set()


def _count_non_link_chars(blocks: Iterable[_Block]) -> int:
    return sum(block.plain_chars for block in blocks)


def _is_title_of(title: _Element, content: _Element) -> bool:
    return bool(
        title.region or title.box.heads_content or _contains(title.box, content)
    )


def _iter_ancestors(element: _Element) -> Iterator[_Element]:
    while element := element.box:
        yield element


def _contains(outer: _Element, inner: _Element) -> bool:
    return outer.opened <= inner.opened <= outer.closed


def _find_content_subtree(
    candidates: list[_Block], boxes: list[_Element]
) -> set[_Element]:
    """Return the smallest subtree around the title or longest block that has at least as much text as the longest."""
    anchor = max(
        candidates,
        key=lambda block: (block.box.tag == "h1" and not block.mark, block.plain_chars),
    ).box
    container = anchor.box or anchor
    max_block_chars = max(block.plain_chars for block in candidates)
    while container.box and container.plain_chars < max_block_chars:
        container = container.box
    subtree = {container}
    for box in boxes:
        if box.box in subtree:
            subtree.add(box)
    return subtree


def _tree_distance(left: _Element, right: _Element) -> int:
    distance = 0
    while left is not right and distance < 8:
        left, right = (
            (left.box, right) if left.depth >= right.depth else (left, right.box)
        )
        distance += 1
    return distance
