"""SuperMinHash signatures (Ertl, 2017) and LSH band keys, vectorised over a batch of sets."""

import numpy as np

from orbitloom.llm.arrays import GOLDEN_GAMMA, get_parent_indices, mix64

_EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Return a signature of `size` values for each set of hashes.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each element generates its own
    permutation of the slots and a candidate value `rank + fraction` for the slot at each rank; each slot keeps
    its minimum. With only one candidate per element and rank, the minima come from distinct elements more often
    than with independent hashes, which lowers the variance. A set terminates early once all its slots are filled,
    since later ranks cannot produce a smaller value. Large sets terminate after the first rank.
    """
    signatures = np.full((len(bounds) - 1, size), _EMPTY_SLOT)
    set_indices = get_parent_indices(bounds)
    is_active = np.diff(bounds) > 0
    permutations = offsets = None
    for rank in range(size):
        elements = elements + GOLDEN_GAMMA
        random_bits = mix64(elements)
        slot = swap_index = rank + (
            ((random_bits & 0xFFFFFFFF) * (size - rank)) >> 32
        ).astype(np.int64)
        if rank:
            # One step of a Fisher-Yates shuffle for every element.
            slot = permutations[offsets + swap_index]
            permutations[offsets + swap_index] = permutations[offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_indices * size + slot,
            (random_bits >> 32) + (rank << 32),
        )

        is_active[is_active] = signatures[is_active].max(axis=1) == _EMPTY_SLOT
        active_indices = np.flatnonzero(is_active[set_indices])
        if not len(active_indices):
            break
        elements = elements[active_indices]
        set_indices = set_indices[active_indices]
        if rank:
            offsets = offsets[active_indices]
        else:
            offsets = np.arange(len(elements)) * size
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
            )
            permutations[offsets + swap_index[active_indices]] = 0
    return signatures


def compute_band_keys(
    elements: np.ndarray, bounds: np.ndarray, bands: int, band_size: int
) -> np.ndarray:
    """Return `bands` LSH keys for each set. Two sets share a key if their signatures match across that band."""
    signatures = compute_signatures(elements, bounds, bands * band_size).reshape(
        -1, bands, band_size
    )
    keys = np.arange(bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slot in range(band_size):
        keys = mix64(keys + signatures[:, :, slot])
    return keys.view(np.int64)
