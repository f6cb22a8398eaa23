"""Parse a web page into a flat list of text blocks and compute features for content classification."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

import numpy as np

# Inline elements do not end a block, void elements have no end tag, and non-rendered elements contribute no text.
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)

# Elements that structure text within an article without starting a new page section.
STRUCTURAL_TAGS = set(
    "blockquote dd dl figure li ol p pre table tbody tfoot thead tr ul".split()
)

# Elements that are implicitly closed by the next start tag of the same type.
IMPLICITLY_CLOSED_TAGS = set("a dd dt li option p td th tr".split())

# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header legal
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar
    widget""".split()
)

# Keywords in a class, id or role that indicate main content.
CONTENT_WORDS = set("article body content entry main post story text".split())

_HEADINGS = {f"h{level}": level for level in range(1, 7)}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|is|no|with|tag|category)-\S+")

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "furniture",
    "content",
    "in_section_under_headline",
    *(
        f"{level}_{name}"
        for level in ("inner", "outer")
        for name in ("share", "has_headline", "headline_share")
    ),
)


class _Element(NamedTuple):
    """An open element and the state inherited by the text inside it."""

    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: int = 0
    furniture: int = 0
    content: int = 0
    is_header: bool = False
    containers: tuple[int, int] = (0, 0)
    of_children: tuple[int, int] = (0, 0)


@dataclass(frozen=True)
class Block:
    """Text between two block-level tags.

    `furniture` counts the ancestors marked as boilerplate, such as menus and notices. `content` is 0 if no ancestor is
    marked as main content, 1 if one is marked by its class or id, 2 inside `main`, and 3 inside `article`. `containers`
    holds the numeric ids of the block's container and that container's parent.
    """

    text: str
    words: int
    link_density: float
    heading: int
    furniture: int
    content: int
    containers: tuple[int, int]


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections, whereas browsers treat them as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Build a page's feature matrix, with one row of `FEATURES` per block.

    `content` is 1 inside the elements with the page's highest content score, -1 outside them, and 0 if none is marked
    as content. A neighbor at a different boilerplate depth is uninformative and is treated as missing.
    """
    # An element that wraps all the text of a page with an article is not boilerplate, regardless of its name.
    wrapper_depth = min(
        (
            block.furniture
            for block in blocks
            if not block.furniture or block.content > 1
        ),
        default=0,
    )
    candidate_blocks = [block for block in blocks if block.furniture == wrapper_depth]
    max_content_score = max((block.content for block in candidate_blocks), default=0)
    inner_features = _container_features(candidate_blocks, 0)
    outer_features = _container_features(candidate_blocks, 1)
    headline_containers = {
        block.containers[0] for block in candidate_blocks if block.heading == 1
    }

    rows = []
    for previous_block, block, next_block in zip(
        [None, *blocks], blocks, [*blocks[1:], None], strict=False
    ):
        row = [block.words, block.link_density]
        for neighbor in (previous_block, next_block):
            row += (
                [neighbor.words, neighbor.link_density]
                if neighbor and neighbor.furniture == block.furniture
                else [0, 0]
            )
        row += [
            block.heading,
            block.furniture > wrapper_depth,
            max_content_score and (1 if block.content == max_content_score else -1),
        ]
        rows.append(
            [
                *row,
                block.containers[1] in headline_containers,
                *inner_features(block),
                *outer_features(block),
            ]
        )
    return np.array(rows, np.float64).reshape(-1, len(FEATURES))


def _container_features(
    blocks: list[Block], level: int
) -> Callable[[Block], tuple[float, bool, float]]:
    """Return a function that computes the features of a block's container at `level`.

    The features are the container's share, whether it holds the headline, and the headline container's share. A share
    is a container's non-link word count relative to the largest such count.
    """
    word_counts = Counter()
    for block in blocks:
        word_counts[block.containers[level]] += block.words * (1 - block.link_density)
    max_word_count = max([1, *word_counts.values()])
    headline_containers = {
        block.containers[level] for block in blocks if block.heading == 1
    }
    headline_share = (
        max((word_counts[container] for container in headline_containers), default=0)
        / max_word_count
    )
    return lambda block: (
        word_counts[block.containers[level]] / max_word_count,
        block.containers[level] in headline_containers,
        headline_share,
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._linked, self._after_break = 0, False
        self._owner: _Element | None = None
        self._numbers = count(1)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag == "br" and not self._after_break:
            # A single <br> separates words; a second consecutive one ends the block.
            self._texts.append(" ")
            self._after_break = True
            return
        if (
            tag not in INLINE_TAGS
            and tag not in NON_RENDERED_TAGS
            and not self._open[-1].unseen
        ):
            self.end_block()
            if tag not in VOID_TAGS:
                self._close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag not in VOID_TAGS:
            self._open.append(
                _create_child_element(
                    self._open[-1], tag, dict(attributes), next(self._numbers)
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in VOID_TAGS
            and not self._open[-1].unseen
        ):
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen:
            return
        self._texts.append(data)
        if not data.isspace():
            self._after_break = False
            if not self._owner or element.furniture < self._owner.furniture:
                self._owner = element
            if element.link:
                self._linked += len("".join(data.split()))

    def end_block(self) -> None:
        if self._owner and (words := "".join(self._texts).split()):
            text, owner = " ".join(words), self._owner
            link_density = self._linked / (len(text) - len(words) + 1)
            markup_context = (
                owner.heading,
                owner.furniture,
                owner.content,
                owner.containers,
            )
            self.blocks.append(Block(text, len(words), link_density, *markup_context))
        self._texts, self._owner, self._linked, self._after_break = [], None, 0, False

    def _close(self, tag: str) -> None:
        """Close the innermost `tag`, if one is open, and everything inside it."""
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None], element_id: int
) -> _Element:
    keywords, is_hidden = set(), False
    if attributes and tag not in ("html", "body"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        keywords = {
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _STATE_CLASS_PATTERN.sub("", attribute_text)
            )
        }
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")

    is_inline = tag in INLINE_TAGS
    boilerplate_markers = (keywords & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    content_score = (
        3
        if tag == "article"
        else (
            2
            if tag == "main"
            else int(not is_inline and bool(keywords & CONTENT_WORDS))
        )
    )
    # The headline counts as content, even inside the article's header.
    is_headline = tag == "h1" and parent.is_header and parent.content > 0
    return _Element(
        tag,
        unseen=parent.unseen or is_hidden or tag in NON_RENDERED_TAGS,
        link=parent.link or (tag == "a" and "href" in attributes),
        heading=_HEADINGS.get(tag, parent.heading),
        furniture=(
            0
            if tag == "main"
            else parent.furniture + bool(boilerplate_markers) - is_headline
        ),
        content=max(parent.content, content_score),
        is_header=boilerplate_markers == {"header"},
        containers=parent.containers if is_inline else parent.of_children,
        of_children=(
            parent.of_children
            if is_inline or tag in STRUCTURAL_TAGS
            else (element_id, parent.of_children[0])
        ),
    )
