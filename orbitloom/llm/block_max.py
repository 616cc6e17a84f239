"""Exact top-k search over sparse vectors using a block-max inverted index (Ding and Suel, 2011).

Vectors are grouped into blocks of `block_size` consecutive rows. The index stores each term's maximum
weight per block, which gives an upper bound on the score of any vector in that block. Blocks are scored in
descending order of upper bound, and the search terminates once no remaining block can change the result.
"""

from dataclasses import dataclass

import numpy as np

from orbitloom.llm.arrays import get_parent_indices, ranges, mark_run_starts

# Number of blocks scored in the first batch of a search. The batch size quadruples on each iteration.
_INITIAL_BLOCKS = 8


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format: row `i` is `bounds[i]:bounds[i + 1]` of `terms` and the positive `weights`."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and weights of the row at `index`."""
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.terms[row_slice], self.weights[row_slice]


class BlockMaxIndex:
    """Inverted index over term ids below `n_terms`. A *segment* holds the postings of one term in one block."""

    def __init__(self, rows: SparseRows, n_terms: int, block_size: int = 32):
        order = np.argsort(rows.terms, kind="stable")
        terms = rows.terms[order]
        blocks, slots = np.divmod(get_parent_indices(rows.bounds)[order], block_size)
        self._block_size = block_size
        self._n_blocks = -(-len(rows) // block_size)
        self._slots = slots.astype(np.min_scalar_type(block_size))
        self._weights = rows.weights[order]
        self._segment_starts = np.flatnonzero(
            mark_run_starts(terms) | mark_run_starts(blocks)
        )
        self._segment_lengths = np.diff(self._segment_starts, append=len(terms))
        self._segment_blocks = blocks[self._segment_starts]
        self._segment_maxima = np.maximum.reduceat(self._weights, self._segment_starts)
        self._first_segments = np.searchsorted(
            terms[self._segment_starts], np.arange(n_terms + 1)
        )

    def _score_blocks(
        self,
        count: int,
        positions: np.ndarray,
        segments: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Score all rows in a batch of `count` blocks. `positions` maps each segment to its block within the batch."""
        lengths = self._segment_lengths[segments]
        postings = ranges(self._segment_starts[segments], lengths)
        targets = (
            np.repeat(positions * self._block_size, lengths) + self._slots[postings]
        )
        return np.bincount(
            targets,
            np.repeat(weights, lengths) * self._weights[postings],
            count * self._block_size,
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `k` rows with the largest positive inner product, and their scores. Earlier rows win ties."""
        starts = self._first_segments[terms]
        counts = self._first_segments[terms + 1] - starts
        segments = ranges(starts, counts)
        weights = np.repeat(weights, counts)
        blocks = self._segment_blocks[segments]
        # Upper bounds and scores are summed in the same order, so rounding never makes a score exceed its bound.
        upper_bounds = np.bincount(
            blocks, weights * self._segment_maxima[segments], self._n_blocks
        )
        block_order = np.argsort(-upper_bounds, kind="stable")
        ranks = np.empty_like(block_order)
        ranks[block_order] = np.arange(len(block_order))
        ranks = ranks[blocks]

        rows, scores = np.empty(0, np.int64), np.empty(0)
        offset = 0
        batch_size = _INITIAL_BLOCKS
        min_score = np.finfo(float).tiny
        while count := np.count_nonzero(
            upper_bounds[block_order[offset : offset + batch_size]] >= min_score
        ):
            selected = np.flatnonzero((ranks >= offset) & (ranks < offset + count))
            batch_scores = self._score_blocks(
                count, ranks[selected] - offset, segments[selected], weights[selected]
            )
            candidates = np.flatnonzero(batch_scores >= min_score)
            positions, slots = np.divmod(candidates, self._block_size)
            rows = np.concatenate(
                [rows, block_order[offset + positions] * self._block_size + slots]
            )
            scores = np.concatenate([scores, batch_scores[candidates]])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            offset = offset + count
            batch_size = 4 * batch_size
            min_score = scores[-1] if len(scores) == k else min_score
        return rows, scores
