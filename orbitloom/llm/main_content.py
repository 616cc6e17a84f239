"""Main content extraction: detect boilerplate and locate the article from a single page's markup.

This complements template removal for content that doesn't recur, such as reader comments and rotating adverts,
and for hosts with too few pages to detect a template.
"""

import re
from collections.abc import Iterable
from itertools import accumulate

from orbitloom.llm.html_tree import Element, Outline

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form head label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright discussion disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# A class starting with one of these words is a modifier (e.g. `has-sidebar`) and doesn't identify its element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_IDENTIFIER_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_PATTERN = re.compile(
    r"""aria-hidden\s*=\s*["']?true|display\s*:\s*none|visibility\s*:\s*hidden|\shidden(?![\w-])"""
)


def get_element_identifiers(element: Element) -> list[tuple[str, str]]:
    """Return an element's classes, id and roles as (attribute, value) pairs."""
    matches = (
        _IDENTIFIER_ATTRIBUTE_PATTERN.findall(element.attributes.lower())
        if element.attributes
        else ()
    )
    return [
        (attribute, name)
        for attribute, value in matches
        for name in value.strip("\"'").split()
    ]


def _is_main(element: Element) -> bool:
    return element.tag == "main" or (
        "main" in element.attributes
        and ("role", "main") in get_element_identifiers(element)
    )


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    """Return whether an element is boilerplate or hidden. Headers inside an article hold its headline and are kept."""
    if element.tag in _BOILERPLATE_TAGS or (element.tag == "header" and not in_article):
        return True
    if not element.attributes or element.tag in ("html", "body"):
        return False
    for attribute, name in get_element_identifiers(element):
        words = re.findall("[a-z]+", name)
        if attribute == "role":
            if name in _BOILERPLATE_ROLES:
                return True
        elif words and words[0] not in _MODIFIER_WORDS:
            if _BOILERPLATE_WORDS.intersection(words) or (
                "header" in words and not in_article
            ):
                return True
    return bool(_HIDDEN_PATTERN.search(element.attributes.lower()))


class BlockTotals:
    """Prefix sums of a per-block value, for computing the total within any element."""

    def __init__(self, block_values: Iterable[int]):
        self._running = [0, *accumulate(block_values)]
        self.total = self._running[-1]

    def within(self, element: Element) -> int:
        return self._running[element.end] - self._running[element.first]


def build_block_mask(page: Outline, elements: Iterable[Element]) -> list[bool]:
    """Return a mask of the blocks inside any of `elements`."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def build_content_mask(page: Outline) -> list[bool]:
    """Return a mask of the blocks inside an `article` element or the page's main element."""
    return build_block_mask(
        page,
        (
            element
            for element in page.elements
            if element.tag == "article" or _is_main(element)
        ),
    )


def _build_headline_mask(page: Outline) -> list[bool]:
    return build_block_mask(
        page, (element for element in page.elements if element.tag == "h1")
    )


def find_boilerplate(page: Outline) -> list[Element]:
    """Return the elements marked up as boilerplate, excluding those that wrap the content.

    Content is the main element, an article with a headline, or any element with a headline and most of the text.
    """
    content_mask = build_content_mask(page)
    headline_counts = BlockTotals(_build_headline_mask(page))
    text_lengths = BlockTotals(
        0 if block.all_links else len(block.text) for block in page.blocks
    )
    # Elements are in post-order, so only the most recent content element needs to be tracked.
    boilerplate, last_content_start = [], -1
    for element in page.elements:
        is_large = (
            element.end > element.first + 1
            and 2 * text_lengths.within(element) > text_lengths.total
        )
        if _is_main(element) or (
            headline_counts.within(element) and (element.tag == "article" or is_large)
        ):
            last_content_start = element.first
        elif last_content_start < element.first and _is_boilerplate(
            element, content_mask[element.first]
        ):
            boilerplate.append(element)
    return boilerplate


def extract_article_text(page: Outline, excluded_elements: Iterable[Element]) -> str:
    """Return the article text, one block per line, omitting the blocks in `excluded_elements`.

    Prefers an `article` element with a headline, then the longest one that is not just a teaser. Falls back
    to the main element, then to the smallest element containing a headline and over a quarter of the
    non-headline text. Link-only blocks outside `article` elements are treated as navigation.
    """
    keep_mask = [not excluded for excluded in build_block_mask(page, excluded_elements)]
    is_headline = _build_headline_mask(page)
    in_article = build_block_mask(
        page, (e for e in page.elements if e.tag == "article")
    )
    for index, block in enumerate(page.blocks):
        keep_mask[index] &= (
            not block.all_links or in_article[index] or is_headline[index]
        )
    body_mask = (
        keep and not headline
        for headline, keep in zip(is_headline, keep_mask, strict=True)
    )
    text_lengths = BlockTotals(
        len(block.text) * is_body
        for block, is_body in zip(page.blocks, body_mask, strict=True)
    )
    headline_counts = BlockTotals(
        headline and keep for headline, keep in zip(is_headline, keep_mask, strict=True)
    )

    def has_headline(element: Element) -> bool:
        return headline_counts.within(element) > 0

    def has_enough_text(element: Element) -> bool:
        return 4 * text_lengths.within(element) > text_lengths.total

    articles = [
        e
        for e in page.elements
        if e.tag == "article" and (has_headline(e) or has_enough_text(e))
    ]
    if articles:
        content_root = max(
            articles,
            key=lambda article: (has_headline(article), text_lengths.within(article)),
        )
    else:
        main_elements = (
            e for e in page.elements if _is_main(e) and text_lengths.within(e)
        )
        headline_containers = (
            e for e in page.elements if has_headline(e) and has_enough_text(e)
        )
        content_root = next(main_elements, None) or next(headline_containers, None)
    block_indices = (
        range(content_root.first, content_root.end)
        if content_root
        else range(len(keep_mask))
    )
    return "\n".join(
        page.blocks[index].text for index in block_indices if keep_mask[index]
    )
