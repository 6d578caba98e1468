"""A log-frequency Bloom filter (Talbot and Osborne, 2007) for storing approximate counts.

A key with count ``c`` is inserted once for each level from 1 to ``1 + floor(log2(c))``. A lookup
probes successive levels until the first miss. Levels are never underestimated, and the probability
of an overestimate decays geometrically with the size of the error.

All bits of an insertion are in the same 64-bit cell, so a probe is a single memory access.
"""

from __future__ import annotations

import numpy as np

from logweir.llm.arrays import GOLDEN_GAMMA, mix64

# Together these give a false positive rate of about 1 in 60 probes.
BITS_PER_INSERTION = 10
HASHES = 5

_MAX_LEVEL = 63


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and counts, and return its cells."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(int(levels.sum()) * BITS_PER_INSERTION // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_cells_and_masks(keys, level, len(cells)))
    return cells


def read_levels(
    cells: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its filter, which spans ``sizes[i]`` cells from ``starts[i]``."""
    levels = np.zeros(len(keys), np.uint8)
    active = np.flatnonzero(sizes)
    for level in range(1, _MAX_LEVEL + 1):
        cell_indices, masks = _cells_and_masks(keys[active], level, sizes[active])
        active = active[cells.take(starts[active] + cell_indices) & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each level represents."""
    return np.where(levels > 0, np.ldexp(np.float64(0.75), levels) - 0.5, 0.0)


def _cells_and_masks(
    keys: np.ndarray, level: int, sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each key at the given level."""
    hashes = mix64(keys + np.uint64(level * int(GOLDEN_GAMMA) % 2**64))
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * HASHES, 6):
        masks |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return (hashes >> np.uint64(33)).view(np.int64) * sizes >> 31, masks
