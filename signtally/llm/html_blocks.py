"""Parse a web page into a flat list of text blocks and compute features for classifying them."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "sibling_words",
    "sibling_paragraphs",
    "longest_sibling",
    "is_heading",
    "markup",
)

# Values of the ``markup`` feature: the block is outside the article, unmarked, or inside it.
MARKUP = OUTSIDE, UNMARKED, INSIDE = range(3)

_PARAGRAPH_WORDS = 5

# HTML tags grouped by their role in text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS.union(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_TEXT_GROUP_TAGS = frozenset("blockquote dl figure hgroup li ol ul".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in an element's class, id or role that identify boilerplate or article content.
_BOILERPLATE_NAMES = re.compile(
    r"""(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar
    |navigation|menu|breadcrumbs?|pagination|sidebar|complementary|related|share|social|newsletter
    |subscribe|cookies?|consent|notice|alert|popup|modal|dialog|comments?|replies|reply|footer
    |contentinfo|copyright|masthead|discussion|disqus|gdpr|teasers?)(?![a-z])""",
    re.VERBOSE,
)
_HEADER_NAMES = re.compile(r"(?<![a-z])header(?![a-z])")
_ARTICLE_NAMES = re.compile(
    r"(?<!\S)(?:(?:article|entry|main|post|story)(?:[-_]*(?:body|content|text))?|content)(?!\S)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,}")


class Block(NamedTuple):
    """The text between two block boundaries, with its structural context in the page.

    Blocks share a ``family`` id if their elements have the same parent, ignoring list and quote
    wrappers. ``furniture`` holds the ids of up to two outermost boilerplate ancestors, such as
    menus and forms.
    """

    text: str
    words: int
    link_density: float
    is_heading: bool
    furniture: tuple[int, ...]
    in_article: bool
    family: int


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible, non-empty blocks in document order. Tolerates malformed HTML."""
    parser = _BlockParser()
    # Python rejects integer strings with thousands of digits; they are invalid code points anyway.
    parser.feed(_OVERLONG_REFERENCE.sub("&#65533", html))
    parser.close()
    return _ignore_page_wrappers(parser.blocks)


def compute_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute the ``FEATURES`` for each block of a single page.

    Siblings are blocks with the same ``family``, including the block itself. Sibling features count
    only words outside links, and their sum is normalised by the largest family total on the page.
    """
    counts_by_group = defaultdict(list)
    for block in blocks:
        unlinked_words = (
            0 if block.furniture else block.words * (1 - block.link_density)
        )
        counts_by_group[block.family].append(unlinked_words)
    max_total = max([1, *map(sum, counts_by_group.values())])
    sibling_features = {
        group_id: (
            sum(counts) / max_total,
            sum(n >= _PARAGRAPH_WORDS for n in counts),
            max(counts),
        )
        for group_id, counts in counts_by_group.items()
    }
    has_article_markup = any(
        block.in_article and not block.furniture for block in blocks
    )
    default_markup = OUTSIDE if has_article_markup else UNMARKED
    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            *padded_stats[i + 1],
            *padded_stats[i],
            *padded_stats[i + 2],
            *sibling_features[block.family],
            block.is_heading,
            (
                OUTSIDE
                if block.furniture
                else INSIDE if block.in_article else default_markup
            ),
        )
        for i, block in enumerate(blocks)
    ]


def _ignore_page_wrappers(blocks: list[Block]) -> list[Block]:
    """Ignore a boilerplate ancestor that wraps the whole page, including other boilerplate.

    A page-wide form or "sidebar layout" does not help distinguish content from boilerplate.
    """
    outermost = {block.furniture[:1] for block in blocks}
    if len(outermost) == 1 and any(block.furniture[1:] for block in blocks):
        return [block._replace(furniture=block.furniture[1:]) for block in blocks]
    return blocks


class _Element(NamedTuple):
    """An open element and the parser state that applies to the text inside it."""

    tag: str = ""
    block_depth: int = 0
    unseen: bool = False
    in_link: bool = False
    furniture: tuple[int, ...] = ()
    in_article: bool = False
    family: int = 0
    family_of_children: int = 0


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked_words = 0
        self._numbers = itertools.count(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
            while self._block().tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close_from(self._block().block_depth)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(self._element(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        depth = self._depths[tag][-1] if self._depths[tag] else 0
        if tag in _BLOCK_TAGS and not self._open[depth or -1].unseen:
            self._end_block()
        # Ignore the end tag of an inline element opened outside the current block, unless the
        # element is a link or is hidden.
        if depth and (tag in _BLOCK_TAGS or tag == "a" or self._open[depth].unseen):
            self._close_from(depth)
        elif depth > self._block().block_depth:
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if self._open[-1].in_link:
                self._linked_words += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        (
            _,
            block_depth,
            is_ignored,
            in_link,
            boilerplate_ids,
            in_article,
            group_id,
            child_group_id,
        ) = self._open[-1]
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        is_ignored = (
            is_ignored
            or tag in _IGNORED_TAGS
            or bool(is_hidden and tag not in ("html", "body"))
        )
        in_link = in_link or tag == "a" and "href" in attributes
        if tag in _BLOCK_TAGS:
            block_depth = len(self._open)
            group_id = child_group_id
            child_group_id = (
                group_id if tag in _TEXT_GROUP_TAGS else next(self._numbers)
            )
        if tag == "main":
            boilerplate_ids, in_article = (), True
        elif (
            tag in _BLOCK_TAGS
            and tag not in _HEADING_TAGS
            and tag not in ("html", "body")
        ):
            names = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role")))
            ).lower()
            is_header = not in_article and (
                tag == "header" or _HEADER_NAMES.search(names)
            )
            if (
                tag in _BOILERPLATE_TAGS
                or is_header
                or _BOILERPLATE_NAMES.search(names)
            ):
                boilerplate_ids = (*boilerplate_ids, next(self._numbers))[:2]
            in_article |= bool(tag == "article" or _ARTICLE_NAMES.search(names))
        return _Element(
            tag,
            block_depth,
            is_ignored,
            in_link,
            boilerplate_ids,
            in_article,
            group_id,
            child_group_id,
        )

    def _close_from(self, depth: int) -> None:
        if depth <= self._block().block_depth and not self._open[depth].unseen:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            element = self._block()
            density = min(1.0, self._linked_words / len(words))
            context = (
                element.tag in _HEADING_TAGS,
                element.furniture,
                element.in_article,
            )
            self.blocks.append(
                Block(" ".join(words), len(words), density, *context, element.family)
            )
        self._parts, self._linked_words = [], 0
