"""Sliding-window SimHash fingerprints and an index for exact Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from logweir.llm.arrays import mix64, lengths_to_offsets

BLOCKS, BLOCK_VALUES = 4, 2**16


class WindowFingerprints:
    """Per-bit prefix sums of word hashes, giving any window's bit counts in one subtraction.

    Several small counters are packed into each 64-bit integer. Carries between them cancel out in
    the subtraction as long as each counter can hold ``max_window_size``.
    """

    def __init__(self, words: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(mix64(words).view(np.uint8), bitorder="little")
        lanes = bits.astype(self._counter, copy=False).reshape(-1, 64).view(np.uint64)
        self._totals = np.zeros((len(words) + 1, lanes.shape[1]), np.uint64)
        np.cumsum(lanes, axis=0, out=self._totals[1:])

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint (bitwise majority) of every window of ``size`` words."""
        counts = (self._totals[size:] - self._totals[:-size]).view(self._counter)
        return np.packbits(counts.ravel() > size // 2, bitorder="little").view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    Two fingerprints within ``radius`` bits differ in at most ``radius // 4`` bits of some block.
    Each fingerprint is indexed under all such variants of its blocks, so search has no false
    negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        masks = values[np.bitwise_count(values) <= radius // BLOCKS]
        self._tables = []
        for block in _split_fingerprints(fingerprints):
            variants = (block[:, None] ^ masks).ravel()
            sizes = np.bincount(variants, minlength=BLOCK_VALUES)
            entries = (np.argsort(variants, kind="stable") // len(masks)).astype(
                np.int32
            )
            self._tables.append(
                (sizes > 0, lengths_to_offsets(sizes).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching query and fingerprint indices. Pairs may be duplicated."""
        for block, (occupied, offsets, entries) in zip(
            _split_fingerprints(queries), self._tables
        ):
            active = np.flatnonzero(occupied.take(block))
            buckets = block.take(active)
            cursors = offsets.take(buckets)
            ends = offsets[1:].take(buckets)
            # Scan the buckets of all active queries at once, one entry per iteration.
            while len(active):
                candidates = entries.take(cursors)
                distances = np.bitwise_count(
                    queries.take(active) ^ self.fingerprints.take(candidates)
                )
                if (is_match := distances <= self.radius).any():
                    yield active[is_match], candidates[is_match]
                remaining = np.flatnonzero(cursors + 1 < ends)
                active = active.take(remaining)
                cursors = cursors.take(remaining) + 1
                ends = ends.take(remaining)


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T.astype(np.intp, order="C")
