"""Extract the main text of web pages by detecting and removing each host's site template.

The first pass hashes every element's subtree and counts the pages it appears on per host. The second pass
removes recurring subtrees, along with any other boilerplate identified from the page's own markup.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)

from orbitloom.llm.arrays import lengths_to_bounds
from orbitloom.llm.frames import sanitise_utf8, join_by_size
from orbitloom.llm.html_tree import Element, Outline, read_html
from orbitloom.llm.main_content import (
    BlockTotals,
    extract_article_text,
    find_boilerplate,
    build_content_mask,
    get_element_identifiers,
)
from orbitloom.llm.text import chunk_batches
from orbitloom.sources.scratch import Steps, materialise


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree that appears on at least `min_pages` of a host's pages as template.

    Attributes:
        share: Minimum fraction of the host's pages that must contain the subtree.
        rotating_share: Lower minimum fraction for content such as ads and teasers that rotates through a *slot*
            (a DOM path plus a class name).
        slot_share: Minimum fraction of a slot's occurrences that must come from subtrees meeting `rotating_share`
            for that lower threshold to apply.
        content_min_pages: Minimum page count inside an `article` or `main` element, where widely quoted passages
            are still content. Does not apply to containers with their own class or id.
        content_share: Minimum fraction of the host's pages, also required wherever `content_min_pages` applies.
    """

    min_pages: int = 3
    share: float = 0.5
    rotating_share: float = 0.005
    slot_share: float = 0.7
    content_min_pages: int = 8
    content_share: float = 0.9


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)", 1
    )
    return nullif(lower(host), lit(""))


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    url = sanitise_utf8(col("url"))
    html = sanitise_utf8(col("html"))
    return pages.select(col("page_id").cast("long"), url, html, extract_host(url)).toDF(
        "page_id", "url", "html", "host"
    )


def _hash_element_slot(element: Element) -> int:
    """Hash an element's path together with its first class or id, stripped of digits."""
    identifiers = get_element_identifiers(element)
    first_identifier = identifiers[0][1] if identifiers else ""
    return xxhash.xxh3_64_intdigest(
        first_identifier.encode().translate(None, b"0123456789"), element.path
    )


def _to_hash_list_array(hash_lists: list[Collection[int]]) -> pa.Array:
    offsets = pa.array(
        lengths_to_bounds([len(hashes) for hashes in hash_lists]), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(hash_lists), np.uint64).view(np.int64)
    )


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "html"):
        content_hashes, slot_maps = [], []
        for page in map(read_html, batch["html"].to_pylist()):
            content_hashes.append(
                xxhash.xxh3_64_digest(
                    extract_article_text(page, find_boilerplate(page)).encode()
                )
            )
            slot_maps.append(
                {
                    element.subtree: _hash_element_slot(element)
                    for element in page.elements
                }
            )
        hashes = {
            "subtree": _to_hash_list_array(slot_maps),
            "slot": _to_hash_list_array([slot_map.values() for slot_map in slot_maps]),
        }
        yield pa.record_batch(
            {"host": batch["host"], "content": content_hashes} | hashes
        )


def _count_subtrees(pages: DataFrame, steps: Steps) -> DataFrame:
    """Return the `slot`, page count (`pages`) and host total (`host_pages`) for each `host` and `subtree`."""
    pages_with_host = (
        _select_pages_with_host(pages).filter("host IS NOT NULL").select("host", "html")
    )
    hashed = pages_with_host.mapInArrow(
        _hash_batches,
        "host STRING, content BINARY, subtree ARRAY<BIGINT>, slot ARRAY<BIGINT>",
    )
    deduplicated = hashed.groupBy("host", "content").agg(
        F.max(struct("subtree", "slot")).alias("page")
    )
    deduplicated = steps.materialise(deduplicated.select("host", "page.*"))
    occurrences = deduplicated.select("host", inline(arrays_zip("subtree", "slot")))
    subtree_counts = occurrences.groupBy("host", "subtree").agg(
        F.min("slot").alias("slot"), count("*").alias("pages")
    )
    host_counts = steps.materialise(
        deduplicated.groupBy("host").agg(count("*").alias("host_pages"))
    )
    return join_by_size(
        subtree_counts, host_counts, "host", "inner", length("host") + 32
    )


def learn_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the sorted `subtrees` and `content_subtrees` hashes for each `host` with a detected template.

    All pages are counted after deduplicating by host and article text, so a frequently copied article is not
    mistaken for template. Only hashes are shuffled, keyed by host and subtree. Regardless of a host's page count,
    its hash list is at most 1 / `rotating_share` times as long as that of its average page.
    """
    n_pages = col("pages")
    share = col("pages") / col("host_pages")
    is_recurring = (n_pages >= thresholds.min_pages) & (
        share >= min(thresholds.share, thresholds.rotating_share)
    )
    is_content_template = (n_pages >= thresholds.content_min_pages) & (
        share >= thresholds.content_share
    )
    with Steps(pages.sparkSession) as steps:
        subtree_counts = _count_subtrees(pages, steps)
        candidate = struct(
            "subtree",
            (share >= thresholds.share).alias("steady"),
            is_content_template.alias("in_content"),
        )
        slots = subtree_counts.groupBy("host", "slot").agg(
            collect_list(when(is_recurring, candidate)).alias("recurring"),
            (
                F.sum(when(is_recurring, n_pages))
                >= thresholds.slot_share * F.sum(n_pages)
            ).alias("rotates"),
        )
        template_subtrees = slots.select("host", "rotates", inline("recurring")).filter(
            "steady OR rotates"
        )
        templates = template_subtrees.groupBy("host").agg(
            sort_array(collect_list("subtree")).alias("subtrees"),
            sort_array(collect_list(when(col("in_content"), col("subtree")))).alias(
                "content_subtrees"
            ),
        )
        return materialise(templates)


def _is_named_container(element: Element) -> bool:
    return element.tag in ("div", "section") and bool(get_element_identifiers(element))


def _find_template_elements(
    page: Outline, subtrees: pa.ListScalar, content_subtrees: pa.ListScalar
) -> list[Element]:
    if not subtrees.is_valid:
        return []
    page_hashes = np.array(
        [element.subtree for element in page.elements], np.uint64
    ).view(np.int64)
    hash_lists = (hashes.values.to_numpy() for hashes in (subtrees, content_subtrees))
    in_template, in_content_template = (
        hashes.searchsorted(page_hashes) < hashes.searchsorted(page_hashes, "right")
        for hashes in hash_lists
    )
    content_totals = BlockTotals(build_content_mask(page))
    is_content = [
        content_totals.within(element) and not _is_named_container(element)
        for element in page.elements
    ]
    return list(
        compress(page.elements, np.where(is_content, in_content_template, in_template))
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "html"):
        pages = map(read_html, batch["html"].to_pylist())
        texts = []
        removed_counts = []
        for page, *template in zip(
            pages, batch["subtrees"], batch["content_subtrees"], strict=True
        ):
            template_elements = _find_template_elements(page, *template)
            texts.append(
                extract_article_text(
                    page, [*template_elements, *find_boilerplate(page)]
                )
            )
            removed_counts.append(len(template_elements))
        extracted_columns = {"text": texts, "n_template_elements": removed_counts}
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"]} | extracted_columns
        )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and count of removed template elements (`n_template_elements`).

    `templates` is the output of `learn_templates` on these pages or an earlier crawl. The text has one block per
    line and is empty if there are no blocks, e.g. for null HTML. HTML is never truncated. No template is applied
    if the URL is null or has no host. Each input row produces one output row, including duplicates and rows with
    a null id. Other columns are ignored, and empty input produces empty output.
    """
    row_bytes = length("host") + 8 * (size("subtrees") + size("content_subtrees")) + 64
    with_templates = join_by_size(
        _select_pages_with_host(pages), templates, "host", "left", row_bytes
    )
    schema = "page_id BIGINT, url STRING, text STRING, n_template_elements BIGINT"
    return with_templates.mapInArrow(_extract_batches, schema)
