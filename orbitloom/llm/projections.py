"""Collision counting over random projections (query-aware LSH; Huang et al., 2015), with calibrated recall.

For two unit vectors at distance d, the difference of their Gaussian projections is normally distributed with
standard deviation d. They *collide* if one falls in a window centred on the other. Similar vectors collide on
most projections and unrelated ones on few, so the collision count selects candidates for an exact cosine check.

A window holds a fixed fraction of all vectors, so counting over a whole corpus would take quadratic time.
Collisions are therefore counted within *cells*: vectors with the same signs on a few additional projections.
The number of cells grows with the number of vectors, and cell assignment is repeated for as many *rounds* as
the recall requires.

Shuffling every vector in every round would cost more than the counting. The rounds of one *sweep* therefore
share their first few projections, which partition the vectors into *regions* that fit in a task, so each vector
is shuffled once per sweep.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, combinations_with_replacement, islice, product

import numpy as np

from orbitloom.llm.arrays import mark_run_starts

# Window half-width, as a multiple of the distance between a pair at the threshold.
_WINDOW_RADIUS = 1.5
_MIN_WINDOW = 1e-6

# Minimum fraction of a region's similar pairs that share a cell in at least one round of a sweep.
_SWEEP_RECALL = 0.9

# Spread vectors over several tasks even when they would all fit in one.
_MIN_REGION_BITS = 2

# Maximum number of vectors along either axis of a collision count matrix.
_TILE_VECTORS = 1_024

Pairs = tuple[np.ndarray, np.ndarray]


def _binomial_lower_bound(
    trials: int, success_prob: float, max_failure_prob: float
) -> int:
    """Return the largest k such that P(X < k) <= `max_failure_prob` for X ~ Binomial(`trials`, `success_prob`)."""
    pmf = (
        math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        for k in range(trials)
    )
    return sum(cdf <= max_failure_prob for cdf in accumulate(pmf))


def _count_required_trials(success_prob: float, max_failure_prob: float) -> int:
    """Return the number of independent trials needed so that P(all fail) <= `max_failure_prob`."""
    return (
        math.ceil(math.log(max_failure_prob) / math.log1p(-success_prob))
        if success_prob < 1
        else 1
    )


def _count_required_splits(n_vectors: int, limit: int) -> int:
    return math.ceil(math.log2(max(n_vectors, 1) / limit))


def _split_cells_into_tiles(
    cells: np.ndarray, lot: np.ndarray
) -> dict[int, list[np.ndarray]]:
    lot = lot[np.argsort(cells[lot], kind="stable")]
    groups = np.split(lot, np.flatnonzero(mark_run_starts(cells[lot])))[1:]
    return {
        cells[group[0]]: np.array_split(group, -(-len(group) // _TILE_VECTORS))
        for group in groups
    }


def _iter_tile_pairs(
    cells: np.ndarray, lot: np.ndarray, other_lot: np.ndarray | None
) -> Iterator[Pairs]:
    """Yield tile pairs covering every same-cell vector pair within `lot`, or between it and `other_lot` if given."""
    other_tiles = (
        None if other_lot is None else _split_cells_into_tiles(cells, other_lot)
    )
    for cell, tiles in _split_cells_into_tiles(cells, lot).items():
        yield from (
            combinations_with_replacement(tiles, 2)
            if other_tiles is None
            else product(tiles, other_tiles.get(cell, ()))
        )


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search for vector pairs with a cosine similarity of at least `threshold`."""

    threshold: float
    projections: int
    window: float
    min_collisions: int
    region_bits: int
    sweeps: int
    cell_bits: int
    rounds_per_sweep: int
    seed: int
    _directions: dict[tuple[int, int], np.ndarray] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def calibrate(
        cls,
        n_vectors: int,
        threshold: float,
        recall: float,
        cell_vectors: int,
        projections: int,
        seed: int,
        region_vectors: int = 1 << 17,
    ) -> "CollisionSearch":
        """Build a search that finds a pair at the threshold with probability `recall`, or higher for closer pairs.

        The allowed miss rate is split evenly between collision counting and cell assignment, regardless of the
        number of vectors.
        """
        max_failure_prob = (1 - recall) / 2
        window = max(_WINDOW_RADIUS * math.sqrt(2 - 2 * threshold), _MIN_WINDOW)
        min_collisions = _binomial_lower_bound(
            projections, math.erf(_WINDOW_RADIUS / math.sqrt(2)), max_failure_prob
        )

        total_bits = max(
            1, _count_required_splits(n_vectors, min(cell_vectors, region_vectors))
        )
        region_bits = min(
            total_bits,
            max(_MIN_REGION_BITS, _count_required_splits(n_vectors, region_vectors)),
        )
        cell_bits = total_bits - region_bits
        same_sign_prob = 1 - math.acos(threshold) / math.pi
        rounds = _count_required_trials(same_sign_prob**cell_bits, 1 - _SWEEP_RECALL)
        sweeps = _count_required_trials(
            same_sign_prob**region_bits
            * (1 - (1 - same_sign_prob**cell_bits) ** rounds),
            max_failure_prob,
        )
        return cls(
            threshold,
            projections,
            window,
            min_collisions,
            region_bits,
            sweeps,
            cell_bits,
            rounds,
            seed,
        )

    def _project(self, vectors: np.ndarray, stream_id: int, count: int) -> np.ndarray:
        dimension = vectors.shape[1]
        if (stream_id, dimension) not in self._directions:
            rng = np.random.default_rng([self.seed, stream_id])
            self._directions[stream_id, dimension] = rng.standard_normal(
                (dimension, count)
            )
        return vectors @ self._directions[stream_id, dimension]

    def _sweep_cells(self, vectors: np.ndarray, sweep: int) -> np.ndarray:
        """Return the cell ids for one sweep as a (rounds, vectors) array."""
        sign_bits = (
            self._project(
                vectors,
                2 + sweep,
                self.region_bits + self.rounds_per_sweep * self.cell_bits,
            )
            > 0
        )
        region_signs, cell_signs = np.split(sign_bits, [self.region_bits], axis=1)
        local_cells = cell_signs.reshape(
            len(vectors), self.rounds_per_sweep, self.cell_bits
        ) @ (1 << np.arange(self.cell_bits))
        return (local_cells.T << self.region_bits) + region_signs @ (
            1 << np.arange(self.region_bits)
        )

    def _rounds(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        for sweep in range(self.sweeps):
            yield from self._sweep_cells(vectors, sweep)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each round of each sweep. The lowest `region_bits` bits are the region id."""
        return np.column_stack(list(self._rounds(vectors)))

    def positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors onto the directions used for collision counting."""
        return self._project(unit_vectors, 1, self.projections)

    def collisions(self, queries: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Count, for each query, the projections on which each unit vector in `others` falls in the query's window."""
        rank_dtype = np.min_scalar_type(len(others))
        counts = np.zeros(
            (len(queries), len(others)), np.min_scalar_type(self.projections)
        )
        ranks = np.empty(len(others), rank_dtype)
        rank_offsets = np.empty(counts.shape, rank_dtype)
        in_window = np.empty(counts.shape, bool)
        for centres, values in zip(
            self.positions(queries).T, self.positions(others).T, strict=True
        ):
            order = np.argsort(values)
            ranks[order] = np.arange(len(others))
            windows = [centres - self.window, centres + self.window]
            start, end = np.searchsorted(values[order], windows).astype(rank_dtype)
            # Unsigned subtraction wraps around, so one comparison tests both ends of the window.
            np.subtract(ranks, start[:, None], out=rank_offsets)
            counts += np.less(rank_offsets, (end - start)[:, None], out=in_window).view(
                np.uint8
            )
        return counts

    def _new_links(
        self,
        queries: np.ndarray,
        others: np.ndarray,
        is_self_join: bool,
        earlier_rounds: int,
    ) -> Pairs:
        """Return pairs that meet the collision and exact cosine thresholds and shared no cell in an earlier round."""
        query_norms = np.linalg.norm(queries, axis=1)
        other_norms = np.linalg.norm(others, axis=1)
        is_candidate = (
            self.collisions(
                queries / query_norms[:, None], others / other_norms[:, None]
            )
            >= self.min_collisions
        )
        if is_self_join:
            is_candidate = np.triu(is_candidate, 1)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        queries, others = queries[rows], others[columns]
        cosines = queries @ others.T / np.outer(query_norms[rows], other_norms[columns])
        left, right = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & (cosines >= self.threshold)
        )
        for cells, other_cells in islice(
            zip(self._rounds(queries), self._rounds(others), strict=True),
            earlier_rounds,
        ):
            if not len(left):
                break
            is_new = cells[left] != other_cells[right]
            left, right = left[is_new], right[is_new]
        return rows[left], columns[right]

    def links(
        self,
        vectors: np.ndarray,
        sweep: int,
        lot: np.ndarray,
        other_lot: np.ndarray | None,
    ) -> Iterator[Pairs]:
        """Yield the links first found in `sweep`, tile by tile, within `lot` or between it and `other_lot` if given.

        `lot` and `other_lot` are batches from one region. Both they and the links are indices into `vectors`.
        """
        for earlier_rounds, cells in enumerate(
            self._sweep_cells(vectors, sweep), sweep * self.rounds_per_sweep
        ):
            for query_tile, other_tile in _iter_tile_pairs(cells, lot, other_lot):
                left, right = self._new_links(
                    vectors[query_tile],
                    vectors[other_tile],
                    query_tile is other_tile,
                    earlier_rounds,
                )
                if len(left):
                    yield query_tile[left], other_tile[right]
