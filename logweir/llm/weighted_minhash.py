"""TF-IDF shingle weights, weighted MinHash signatures and exact weighted Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from logweir.llm.arrays import (
    GOLDEN_GAMMA,
    search_sorted_keys,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    run_offsets,
)
from logweir.llm.texts import CHUNK_ROWS, TextBatch, hash_shingles, hash_words

# Pack the row index and shingle hash into one key, so that a single sort orders a whole chunk.
_ROW_BITS = np.uint64((CHUNK_ROWS - 1).bit_length())
_SHINGLE_BITS = np.uint64(64) - _ROW_BITS

# Number of shingles per dense matrix multiplication during verification.
_COLUMN_BATCH_SIZE = 2048


@dataclass
class ShingleCounts:
    """The distinct shingles and their term frequencies for each text in a chunk."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, shingle_words: int) -> ShingleCounts:
        hashes = hash_shingles(hash_words(texts), shingle_words)
        rows = offsets_to_segment_ids(hashes.offsets).view(np.uint64)
        keys = np.sort(rows << _SHINGLE_BITS | hashes.values >> _ROW_BITS)
        runs = run_offsets(keys)
        shingles = (keys[runs[:-1]] << _ROW_BITS >> _ROW_BITS).view(np.int64)
        return cls(shingles, np.diff(runs), np.searchsorted(runs, hashes.offsets))


@dataclass
class IdfTable:
    """The sorted ``common`` shingles and their IDF weights, scaled so rare shingles weigh 1."""

    common: np.ndarray
    weights: np.ndarray

    def of(self, shingles: np.ndarray) -> np.ndarray:
        weights, (found, indices) = np.ones(len(shingles)), search_sorted_keys(
            self.common, shingles
        )
        weights[found] = self.weights[indices]
        return weights


def compute_signatures(
    bags: ShingleCounts, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute one signature per text using improved consistent weighted sampling (Ioffe, 2010).

    The probability that two texts match on a sample equals their weighted Jaccard similarity.
    Nearly all shingles have weight 1, and among those the lowest hash has the lowest key (see
    ``_draw_sample_keys``). Only that one needs to be compared with shingles of other weights.
    """
    hashes = bags.shingles.astype(np.uint32)
    num_texts = len(bags.offsets) - 1
    is_unit = weights == 1
    non_unit_idx = np.flatnonzero(weights != 1)
    non_unit_offsets = np.searchsorted(non_unit_idx, bags.offsets)
    unit_offsets = bags.offsets - non_unit_offsets
    unit_rows = np.flatnonzero(np.diff(unit_offsets))
    permutations = mix64(np.arange(1, num_samples + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)

    unit_hashes = hashes[is_unit]
    starts = unit_offsets[unit_rows]
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.array(
        [np.minimum.reduceat(unit_hashes * factor, starts) for factor in permutations]
    ).T
    min_keys = np.full((num_texts, num_samples), sentinel)
    min_keys[unit_rows] = _draw_sample_keys(min_hashes, np.float32(0))

    log_weights = np.log(weights[non_unit_idx], dtype=np.float32)[:, None]
    batch_size = max(2**17 // max(len(non_unit_idx), 1), 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, num_samples, batch_size)
    ):
        keys = _draw_sample_keys(
            hashes[non_unit_idx, None] * permutations[batch], log_weights
        )
        batch_min_keys = reduce_segments(np.minimum, keys, non_unit_offsets, sentinel)
        min_keys[:, batch] = np.minimum(min_keys[:, batch], batch_min_keys)
    return min_keys.astype(np.uint32)


def _draw_sample_keys(hashes: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Pack the key to minimize (high 32 bits) with a hash of the shingle and step (low 32 bits).

    Ioffe's method draws ``r`` and ``c`` from Gamma(2, 1) and ``beta`` uniformly. Here they are
    derived from three exponential variates: ``c = a + b``, ``r = u + log(c / a)`` and
    ``beta = u / r`` have exactly the same joint distribution. The step is then
    ``floor((log(weight) + u) / r)`` and the key is ``a * exp(-r * step)``. At weight 1 the step is
    0 and the key is ``a``, which increases monotonically with the hash.
    """
    random_bits = mix64(hashes.astype(np.uint64))
    a = -np.log1p((hashes.astype(np.float32) + 0.5) * np.float32(-0.9999999 / 2**32))
    b, u = (
        -np.log(((bits & np.uint64(2**22 - 1)).astype(np.float32) + 0.5) / 2**22)
        for bits in (random_bits, random_bits >> np.uint64(32))
    )
    r = u + np.log1p(b / a)
    steps = np.floor((log_weights + u) / r)
    keys = (a * np.exp(-r * steps)).view(np.uint32).astype(np.uint64)
    return (
        keys << np.uint64(32)
        | hashes + steps.astype(np.int32).view(np.uint32) * 0x9E3779B1
    )


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for band_samples in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys * GOLDEN_GAMMA + band_samples)
    return keys.view(np.int64)


def weighted_jaccard(
    texts: TextBatch, probes: np.ndarray, idf: IdfTable, shingle_words: int
) -> np.ndarray:
    """Compute the exact similarity between the texts at indices ``probes`` and all ``texts``.

    Each occurrence of a shingle becomes a separate element weighted by its IDF. The sum of minimum
    TF-IDF weights is then the weight of the intersection, which is computed as a matrix product.
    """
    bags = [ShingleCounts.of(chunk, shingle_words) for chunk in texts.portions()]
    shingles = np.concatenate([bag.shingles for bag in bags])
    counts = np.concatenate([bag.counts for bag in bags])
    rows = np.repeat(
        np.arange(len(texts)), np.concatenate([np.diff(bag.offsets) for bag in bags])
    )
    occurrences = concat_ranges(np.zeros_like(counts), counts).view(np.uint64)
    elements = np.repeat(shingles, counts).view(np.uint64) + occurrences * GOLDEN_GAMMA
    rows = np.repeat(rows, counts)
    weights = np.repeat(idf.of(shingles), counts)
    totals = np.bincount(rows, weights, len(texts))

    order = np.argsort(elements)
    runs = run_offsets(elements[order])
    run_starts = runs[:-1][np.diff(runs) > 1]
    doc_freqs = np.diff(runs)[np.diff(runs) > 1]
    intersection = np.zeros((len(probes), len(texts)))
    for i in range(0, len(run_starts), _COLUMN_BATCH_SIZE):
        starts, sizes = (
            array[i : i + _COLUMN_BATCH_SIZE] for array in (run_starts, doc_freqs)
        )
        incidence = np.zeros((len(texts), len(starts)))
        incidence[
            rows[order[concat_ranges(starts, sizes)]],
            np.repeat(np.arange(len(starts)), sizes),
        ] = 1
        intersection += (incidence[probes] * weights[order[starts]]) @ incidence.T
    intersection[np.arange(len(probes)), probes] = totals[probes]
    return (
        intersection / np.maximum(totals[probes, None] + totals - intersection, 1e-9)
    ).round(9)
