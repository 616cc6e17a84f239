"""Lenient single-pass HTML parser that produces text blocks and the hashed elements containing them."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Inline elements, which don't end a text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End-tag patterns for elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can appear inside a paragraph without closing it.
_PHRASING_TAGS = frozenset(
    "audio button canvas label math object select svg video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(_HEADINGS, _HEADINGS)

# Matches a tag, comment or declaration. Unterminated markup matches to the end of input, so no text is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)


@dataclass(slots=True)
class Block:
    """A text block with character references decoded and whitespace collapsed.

    `all_links` is true if the block has no words outside links.
    """

    text: str
    all_links: bool


@dataclass(slots=True)
class Element:
    """An HTML element spanning the blocks from `first` (inclusive) to `end` (exclusive).

    `subtree` is a hash of its ancestors' tag names and of all elements and text within it. Attributes
    are excluded because they often vary from page to page.
    """

    tag: str
    attributes: str
    path: int
    first: int
    end: int = 0
    subtree: int = 0


@dataclass
class Outline:
    """A page's text blocks in document order, and the elements containing at least one block in post-order."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def _tokenize_html(html: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield (preceding text, tag name or None, is end tag, attributes) for each markup token."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        closing, tag, attributes = match.groups()
        tag = tag and tag.lower()
        text = html[position : match.start()]
        position = match.end()
        if tag in _RAW_TEXT_END_PATTERNS:
            position = (
                position
                if closing or attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            )
            tag = None
        yield text, tag, bool(closing), attributes
    yield html[position:], None, False, ""


class _OutlineParser:
    def __init__(self) -> None:
        self.outline = Outline()
        self._open = [Element("", "", 0, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._all_links = False, True

    def read(self, html: str) -> Outline:
        for text, tag, closing, attributes in _tokenize_html(html):
            if text:
                self._pieces.append(unescape(text))
                self._all_links = self._all_links and (
                    self._in_link or not any(map(str.isalnum, self._pieces[-1]))
                )
            if tag == "a":
                self._in_link = not closing and "href" in attributes.lower()
            elif tag and tag not in _INLINE_TAGS:
                self._end_block()
                if closing:
                    self._close(tag)
                elif tag not in _VOID_TAGS:
                    self._start(tag, attributes)
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()
        return self.outline

    def _end_block(self) -> None:
        if not self._pieces:
            return
        # Unlike str.split, bytes.split preserves non-breaking spaces and other Unicode whitespace.
        if text := b" ".join("".join(self._pieces).encode().split()):
            self.outline.blocks.append(Block(text.decode(), self._all_links))
            self._open[-1].subtree = xxhash.xxh3_64_intdigest(
                text, self._open[-1].subtree
            )
        self._pieces, self._all_links = [], True

    def _start(self, tag: str, attributes: str) -> None:
        while (current_tag := self._open[-1].tag) in _IMPLIED_END_TAGS.get(tag, ()) or (
            current_tag in ("p", "head") and tag not in _PHRASING_TAGS
        ):
            self._close_innermost()
        if not attributes.endswith(("/", "/ ")) or attributes[-2:-1].isalnum():
            path_hash = xxhash.xxh3_64_intdigest(tag.encode(), self._open[-1].path)
            self._open.append(
                Element(
                    tag,
                    attributes,
                    path_hash,
                    len(self.outline.blocks),
                    subtree=path_hash,
                )
            )
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def _close_innermost(self) -> str:
        element = self._open.pop()
        element.end = len(self.outline.blocks)
        self._open_tags[element.tag] -= 1
        if element.end > element.first:
            self.outline.elements.append(element)
            self._open[-1].subtree = xxhash.xxh3_64_intdigest(
                element.subtree.to_bytes(8), self._open[-1].subtree
            )
        return element.tag


def read_html(html: str | None) -> Outline:
    """Parse HTML into an `Outline` in linear time, even if it is malformed or deeply nested. `<br>` ends a block."""
    return _OutlineParser().read(html or "")
