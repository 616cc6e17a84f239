"""Simple-8b encoding (Anh and Moffat, 2010) of token ids, in independently decodable blocks.

The top 4 bits of each 64-bit word are a selector that defines how ids are packed into the other 60 bits. An id
wider than 20 bits would leave room for at most one other, so it is *escaped*: its slot holds a sentinel, and
the id is stored in a separate array. Words never cross block boundaries.
"""

from dataclasses import dataclass

import numpy as np

from orbitloom.llm.arrays import lengths_to_bounds

# Ids per word and bits per id for each of the 16 selectors.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

ESCAPE = (1 << 20) - 1
BLOCK_IDS = 1024


@dataclass(frozen=True)
class PackedIds:
    """Encoded ids. `offsets[b]` holds block `b`'s start offsets in `words` and `escapes`; the last row marks the end."""

    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position without crossing a block boundary."""
    sentinel_width = np.iinfo(np.uint8).max
    n_blocks = -(-len(values) // BLOCK_IDS)
    max_widths = np.full((n_blocks, BLOCK_IDS), sentinel_width, np.uint8)
    max_widths.ravel()[: len(values)] = np.frexp(values.astype(np.float32))[1]
    selectors = np.full(max_widths.shape, len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        # Sliding-window maximum: two overlapping windows of the previous size cover one of the current size.
        step = COUNTS[selector] - COUNTS[selector + 1]
        max_widths[:, :-step] = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        max_widths[:, -step:] = sentinel_width
        fits = max_widths <= WIDTHS[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the start position of each word under greedy packing, vectorised across blocks."""
    is_word_start = np.zeros(len(selectors), bool)
    counts = np.array(COUNTS)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + counts[selectors[positions]]
        in_bounds = positions < ends
        positions = positions[in_bounds]
        ends = ends[in_bounds]
    return np.flatnonzero(is_word_start)


def pack(ids: np.ndarray) -> PackedIds:
    """Encode unsigned 32-bit ids."""
    values = np.minimum(ids, ESCAPE)
    escape_indices = np.flatnonzero(ids >= ESCAPE)
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    selectors = _choose_selectors(values)
    starts = _find_word_starts(selectors, block_bounds)
    selectors = selectors[starts]
    words = np.empty(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        group_starts = starts[word_indices]
        group_words = np.full(len(word_indices), selector << 60, np.uint64)
        for slot in range(COUNTS[selector]):
            group_words |= values[slot:][group_starts].astype(np.uint64) << (
                slot * WIDTHS[selector]
            )
        words[word_indices] = group_words
    offsets = np.column_stack(
        [
            np.searchsorted(starts, block_bounds),
            np.searchsorted(escape_indices, block_bounds),
        ]
    )
    return PackedIds(offsets, words, ids[escape_indices])


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids in any run of complete blocks. Words with the same selector are decoded together."""
    selectors = (words >> 60).astype(np.uint8)
    starts = lengths_to_bounds(np.array(COUNTS)[selectors])
    ids = np.empty(starts[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        group_starts = starts[word_indices]
        group_words = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            ids[slot:][group_starts] = (group_words >> (slot * width)) & (
                (1 << width) - 1
            )
    ids[ids == ESCAPE] = escapes
    return ids
