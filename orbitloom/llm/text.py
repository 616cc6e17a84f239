"""What a word is, and how tasks cut batches of text into words without a Python loop over them."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orbitloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    get_parent_indices,
    ranges,
    mark_run_starts,
    mix64,
)

# Words are separated by space, tab, LF, VT, FF and CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A task's arrays take some fifty times the bytes of the text that it works on at once.
CHUNK_BYTES = 2 << 20


def _chunk_slices(texts: pa.Array) -> list[slice]:
    starts = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(mark_run_starts(starts // CHUNK_BYTES)).tolist()
    return [slice(*pair) for pair in pairwise([*cuts, len(texts)])]


def chunk_texts(texts: pa.Array) -> list[pa.Array]:
    """Texts in runs of about `CHUNK_BYTES`. No text is cut."""
    return [texts[part] for part in _chunk_slices(texts)]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rows in runs whose `column` holds about `CHUNK_BYTES`."""
    for batch in batches:
        yield from (batch[part] for part in _chunk_slices(batch[column]))


@dataclass(frozen=True)
class Words:
    """The words of some texts: those of text `i` are `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts at white space. A null text has no words."""
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = pieces.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        bounds = pieces.offsets.to_numpy()
        # White space at either end of a text leaves an empty piece.
        empty = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty),
            bounds - np.searchsorted(empty, bounds),
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct runs of `width` words as sorted 64-bit hashes, and their bounds.

        A text of fewer words has one shingle, all of its words, and a text without words has none.
        """
        spellings = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        lengths, gap = np.diff(self.bounds), width - 1
        # Zeros after each text fill up the shingle of a short one.
        starts = lengths_to_bounds(lengths + gap)
        padded = np.zeros(starts[-1] + gap, np.uint64)
        padded[ranges(starts[:-1], lengths)] = word_hashes[self.codes]
        rolled = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolled *= GOLDEN_GAMMA
            rolled += padded[shift : shift + len(rolled)]

        counts = np.maximum(lengths - gap, lengths > 0)
        hashes = mix64(rolled[ranges(starts[:-1], counts)])
        bounds = lengths_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        first = mark_run_starts(hashes) | mark_run_starts(get_parent_indices(bounds))
        return hashes[first], lengths_to_bounds(first)[bounds]
