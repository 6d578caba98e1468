"""Vectorized hashing and ragged-array helpers for processing batches within a task."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start`` to ``start + length - 1`` of every range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each segment of ``values``, using ``fill_value`` for empty segments."""
    result = np.full((len(offsets) - 1, *values.shape[1:]), fill_value, values.dtype)
    is_non_empty = offsets[:-1] < offsets[1:]
    result[is_non_empty] = ufunc.reduceat(values, offsets[:-1][is_non_empty])
    return result


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    return keys[order[offsets[:-1]]], reduce_segments(
        np.add, counts[order].astype(np.int64), offsets
    )


def search_sorted_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matched ``keys`` and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == keys[in_bounds]]
    return matched, positions[matched]


def load_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each range as a zero-padded little-endian integer."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    sliding_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return sliding_view[starts] & _LOW_BYTES.take(lengths, mode="clip")


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each range's full content, deterministic across machines."""
    data = values.view(np.uint8)
    starts, lengths = starts * values.itemsize, (ends - starts) * values.itemsize
    hashes = (
        mix64(load_uint64_prefixes(data, starts, lengths))
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_ranges = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, num_extra_blocks)
    byte_offsets = 8 * concat_ranges(np.ones_like(num_extra_blocks), num_extra_blocks)
    blocks = load_uint64_prefixes(
        data, starts[range_ids] + byte_offsets, lengths[range_ids] - byte_offsets
    )
    np.add.at(
        hashes, range_ids, mix64(blocks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return hashes


def connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node ID in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
