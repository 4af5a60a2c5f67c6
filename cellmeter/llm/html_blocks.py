"""Parse a web page into a flat list of text blocks with shallow features (Kohlschütter et al., 2010)."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from operator import attrgetter
from typing import NamedTuple

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag, and elements whose content is excluded from the text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_REGION_TAGS = _BLOCK_TAGS - _HEADINGS - {"html", "body"}
_CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav td".split()
)
_PROSE_TAGS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright
    dialog disclaimer discussion disqus foot footer gdpr header login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo rail recommended related replies reply respond
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Keywords that indicate the main content.
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# In names such as "has-sidebar" or "tag-social", what follows these words is not the element's own role.
_QUALIFIER = re.compile(r"(?<![a-z])(?:and|category|has|no|tag|with|without)[-_]\S*")
_MIN_WRAPPED_WORDS = 40
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class MarkupHint(IntEnum):
    """A hint from a block's enclosing elements, ordered from boilerplate to main content."""

    FURNITURE = 0
    BESIDE_CONTENT = 1
    NONE = 2
    CONTENT = 3


class BlockFeatures(NamedTuple):
    """Classifier features for a block. Link density is the fraction of its characters inside links.

    ``beside_most_text`` is true for blocks outside the container with the most body text.
    """

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    is_heading: bool
    is_prose: bool
    marking: MarkupHint
    beside_most_text: bool


@dataclass
class _Container:
    """An element's block index range and the non-link word count of the blocks directly inside it."""

    first: int = 0
    end: int | None = None
    words: float = 0
    parent: int = 0
    furniture: int = 0


class _Element(NamedTuple):
    """An open element on the parser stack.

    ``content`` is 3 inside an article, 2 inside a main element and 1 if only a content keyword matches.
    ``furniture`` counts the enclosing elements marked as boilerplate, including this one.
    """

    tag: str = ""
    block: str = ""
    content: int = 0
    furniture: int = 0
    is_link: bool = False
    is_unread: bool = False
    container: int = 0


class _Block(NamedTuple):
    text: str = ""
    words: int = 0
    link_density: float = 0.0
    element: _Element = _Element()


def extract_text_blocks(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return visible blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser can raise on "<![", which browsers treat as a comment, and on very long numeric references.
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(
            r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}")
        ).replace("<![", "<! [")
    )
    parser.close()
    blocks = parser.blocks
    # Some sites wrap everything in a form, leave a header open or name a wrapper after its sidebar, so
    # ignore boilerplate markers around a container that has both a headline and the most text.
    largest = max(parser.containers, key=attrgetter("words"))
    has_headline = any(
        block.element.block == "h1" for block in blocks[largest.first : largest.end]
    )
    wrapper_depth = (
        largest.furniture if has_headline and largest.words >= _MIN_WRAPPED_WORDS else 0
    )
    largest = max(
        (c for c in parser.containers if c.furniture <= wrapper_depth),
        key=attrgetter("words"),
    )
    # If a page has several kinds of content marker, use the most specific one.
    content_level = max(
        (b.element.content for b in blocks if b.element.furniture <= wrapper_depth),
        default=0,
    )
    main_text_range = range(len(blocks))[largest.first : largest.end]

    def get_markup_hint(element: _Element) -> MarkupHint:
        if element.furniture > wrapper_depth:
            return MarkupHint.FURNITURE
        if element.content < content_level:
            return MarkupHint.BESIDE_CONTENT
        return MarkupHint.CONTENT if content_level else MarkupHint.NONE

    padded = [_Block(), *blocks, _Block()]
    return [
        (
            block.text,
            BlockFeatures(
                block.words,
                block.link_density,
                prev_block.words,
                prev_block.link_density,
                next_block.words,
                next_block.link_density,
                block.element.block in _HEADINGS,
                block.element.block in _PROSE_TAGS,
                get_markup_hint(block.element),
                index not in main_text_range,
            ),
        )
        for index, (prev_block, block, next_block) in enumerate(
            zip(padded, blocks, padded[2:], strict=False)
        )
    ]


class _BlockParser(HTMLParser):
    """A parser that tolerates unclosed and unmatched tags, at constant cost per tag at any nesting depth."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self.containers = [_Container()]
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked_characters = 0
        self._owner: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._open[-1].block == "p" or self._open[
                -1
            ].block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1].block)
            self._end_block()
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" == self._open[-1].tag:
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            element = _create_child_element(self._open[-1], tag, dict(attrs))
            if tag in _CONTAINER_TAGS:
                element = element._replace(container=len(self.containers))
                self.containers.append(
                    _Container(
                        len(self.blocks),
                        parent=self._open[-1].container,
                        furniture=element.furniture,
                    )
                )
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An inline end tag does not close block elements that were opened inside it.
        closes_blocks = tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS
        while self._open_tags[tag] and (
            closes_blocks or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _CONTAINER_TAGS:
                self.containers[closed.container].end = len(self.blocks)
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_unread:
            return
        if not data.isspace():
            self._owner = self._owner or element
            if element.is_link:
                self._linked_characters += sum(map(len, data.split()))
        self._parts.append(data)

    def close(self) -> None:
        # Drop a truncated tag or comment at the end of the input so it is not emitted as text.
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._owner and (words := "".join(self._parts).split()):
            text = " ".join(words)
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            self.blocks.append(_Block(text, len(words), link_density, self._owner))
            container = self.containers[self._owner.container]
            # Treat a div that directly contains text as a paragraph of its parent container.
            if self._owner.block == "div":
                container = self.containers[container.parent]
            if container.furniture == self._owner.furniture:
                container.words += len(words) * (1 - link_density)
        self._parts, self._linked_characters, self._owner = [], 0, None


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    role_words = (
        _extract_role_words(attributes)
        if attributes and tag in _REGION_TAGS
        else frozenset()
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    content_level = max(
        parent.content,
        3 if tag == "article" else 2 if is_main else bool(role_words & _CONTENT_WORDS),
    )
    boilerplate_markers = role_words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    # Unlike a page header, an article header contains the headline and is not boilerplate.
    is_article_header = boilerplate_markers == {"header"} and (
        content_level > 1 or role_words & _CONTENT_WORDS - {"main"}
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    return _Element(
        tag,
        tag if tag in _BLOCK_TAGS else parent.block,
        content_level,
        parent.furniture
        + bool(boilerplate_markers and not is_main and not is_article_header),
        parent.is_link or tag == "a" and "href" in attributes,
        parent.is_unread
        or tag in _SKIPPED_TAGS
        or is_hidden
        and tag not in ("html", "body"),
        parent.container,
    )


def _extract_role_words(attributes: dict[str, str | None]) -> frozenset[str]:
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    return frozenset(
        re.findall(
            "[a-z]+", _QUALIFIER.sub("", _CAMEL_CASE_BOUNDARY.sub("-", names).lower())
        )
    )
