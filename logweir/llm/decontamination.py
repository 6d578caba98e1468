"""Detect benchmark contamination: documents that contain text from a benchmark item.

Windows of roughly an item's length slide over each document with a stride of one word. An item is
a candidate for a document if a window's SimHash is within a Hamming radius of one of the item's.
Candidates are verified by their exact weighted shingle overlap. Edits can push a fingerprint outside
the radius, so an item is also a candidate wherever one of its key shingles occurs; every true match
contains at least one of them. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    concat,
    count,
    explode,
    log1p,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from logweir.llm.arrays import GOLDEN_GAMMA, search_sorted_keys, run_offsets
from logweir.llm.simhash import HammingIndex, WindowFingerprints
from logweir.llm.tasks import Columns, annotate_documents, unique_column_name
from logweir.llm.texts import (
    HashSequences,
    TextBatch,
    hash_shingles,
    sliding_hashes,
    hash_words,
)
from logweir.scratch import materialize

MATCHES_TYPE = "array<struct<item_id: long, similarity: double>>"

# Window sizes grow geometrically by this ratio, so items of similar length share a window size.
WINDOW_SIZE_RATIO = 1.2

# A word is common if it accounts for more than this fraction of the items' words.
COMMON_SHARE = 0.003

# Number of window positions fingerprinted per batch.
_POSITIONS_PER_BATCH = 2**14


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    block_words: int = 500_000,
) -> DataFrame:
    """Add ``matches``: the ``item_id`` and ``similarity`` of each matching item, sorted by id.

    Similarity is the largest fraction of an item's distinct shingles found in a single document
    window. Shingles are weighted by inverse document frequency across items, so a prompt shared by
    many items contributes little. Case, whitespace and punctuation are ignored.

    Documents and items whose text is null or shorter than ``shingle_words`` words never match.
    Duplicate items count once, and an empty benchmark produces no matches. Each document is searched
    independently and in full. Other columns are preserved, but an existing ``matches`` is replaced.

    At most ``block_words`` words of the benchmark (or one longer item) are broadcast at a time.
    Each additional block requires another pass over the documents.
    """
    if shingle_words < 2:
        raise ValueError("A shingle needs at least two words")
    sc = documents.sparkSession.sparkContext
    block_matches_col = unique_column_name("found")
    result_df, broadcast_index = (
        documents.withColumn("matches", array().cast(MATCHES_TYPE)),
        None,
    )
    for items in _iter_item_blocks(
        _weighted_items(benchmark, shingle_words), block_words
    ):
        if broadcast_index is not None:
            result_df = materialize(result_df)
            broadcast_index.unpersist()
        broadcast_index = sc.broadcast(
            ItemIndex(items, threshold, shingle_words, radius)
        )
        annotated_df = annotate_documents(
            result_df,
            lambda texts, index=broadcast_index: [index.value.search(texts)],
            f"{block_matches_col} {MATCHES_TYPE}",
        )
        result_df = annotated_df.withColumn(
            "matches", concat("matches", block_matches_col)
        ).drop(block_matches_col)
    return result_df.withColumn("matches", sort_array("matches"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, leaving all columns unchanged."""
    backup_col = unique_column_name("own")
    annotated_df = find_contamination(
        documents.withColumnRenamed("matches", backup_col), benchmark, **options
    )
    return (
        annotated_df.filter(F.size("matches") == 0)
        .drop("matches")
        .toDF(*documents.columns)
    )


@dataclass
class BenchmarkItem:
    """A benchmark item's word hashes in text order, and its sorted distinct shingles with weights."""

    item_id: int | None
    words: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def key_shingles(self, threshold: float) -> np.ndarray:
        """Return the smallest set of shingles that any text reaching ``threshold`` must intersect."""
        by_weight_desc = np.argsort(-self.weights, kind="stable")
        remaining_fraction = (
            1 - self.weights[by_weight_desc].cumsum() / self.weights.sum()
        )
        return self.shingles[
            by_weight_desc[
                : np.count_nonzero(remaining_fraction.round(9) >= threshold) + 1
            ]
        ]

    def best_share(self, shingles: np.ndarray, width: int) -> float:
        """Return the largest fraction of this item's weight in ``width`` consecutive ``shingles``."""
        positions, shingle_ids = search_sorted_keys(self.shingles, shingles)
        order = np.argsort(shingle_ids, kind="stable")
        positions = positions[order]
        shingle_ids = shingle_ids[order]
        # Count only the first occurrence of a shingle within each window.
        prev_positions = np.where(
            np.diff(shingle_ids, prepend=-1) == 0, np.roll(positions, 1), -1
        )
        deltas = np.zeros(len(shingles) + 1)
        np.add.at(
            deltas,
            np.maximum(prev_positions, positions - width) + 1,
            self.weights[shingle_ids],
        )
        np.subtract.at(deltas, positions + 1, self.weights[shingle_ids])
        return round(deltas.cumsum().max() / self.weights.sum(), 9)


class ItemIndex:
    """An index over a block of items: fingerprints by window size, plus key shingles.

    All of an item's windows are indexed at two sizes: the largest window size that fits the whole
    item, and the largest that fits an excerpt with ``threshold`` of its shingles. A document that
    contains such an excerpt verbatim has a window at distance 0, leaving the full radius for edits.

    Stop words would make all window fingerprints similar, so a word that is common among the items
    is hashed as a bigram with the preceding word.
    """

    def __init__(
        self,
        items: list[BenchmarkItem],
        threshold: float,
        shingle_words: int,
        radius: int,
    ):
        self.items = items
        self.threshold = threshold
        self.shingle_words = shingle_words
        word_buckets = np.concatenate([item.words for item in items]).astype(np.uint16)
        self.is_common = np.bincount(word_buckets, minlength=2**16) > max(
            COMMON_SHARE * len(word_buckets), 3
        )
        fingerprints = defaultdict(list)
        item_indices = defaultdict(list)
        for item_idx, item in enumerate(items):
            num_words = len(item.words)
            overlap = shingle_words - 1
            windows = WindowFingerprints(self._features(item.words), num_words)
            for size in {
                _floor_window_size(num_words),
                _floor_window_size(
                    math.ceil(threshold * (num_words - overlap)) + overlap
                ),
            }:
                fingerprints[size].append(np.unique(windows.of_size(size - 1)))
                item_indices[size] += [item_idx] * len(fingerprints[size][-1])
        self.by_size = {
            size: (
                HammingIndex(np.concatenate(arrays), radius),
                np.array(item_indices[size]),
            )
            for size, arrays in fingerprints.items()
        }
        keys = [item.key_shingles(threshold) for item in items]
        order = np.argsort(all_keys := np.concatenate(keys))
        self.key_owners = np.repeat(np.arange(len(items)), list(map(len, keys)))[order]
        self.key_offsets = run_offsets(all_keys[order])
        self.keys = all_keys[order[self.key_offsets[:-1]]]

    def search(self, texts: TextBatch) -> list[list[tuple[int | None, float]]]:
        words = hash_words(texts)
        matches = [[] for _ in range(len(texts))]
        for row, item_idx in self._candidates(words) | self._key_holders(words):
            item = self.items[item_idx]
            # Widen the window to allow for inserted words.
            width = math.ceil(
                (len(item.words) - self.shingle_words + 1) / self.threshold
            )
            similarity = item.best_share(
                sliding_hashes(words[row], self.shingle_words), width
            )
            if similarity >= self.threshold:
                matches[row].append((item.item_id, similarity))
        return matches

    def _features(self, words: np.ndarray) -> np.ndarray:
        """Return one feature hash for each word except the first."""
        return words[1:] + words[:-1] * GOLDEN_GAMMA * self.is_common.take(
            words[1:].astype(np.uint16)
        )

    def _candidates(self, words: HashSequences) -> set[tuple[int, int]]:
        """Return (text, item) index pairs with window fingerprints within the Hamming radius."""
        pairs, max_size = set(), max(self.by_size)
        for start in range(0, len(words.values), _POSITIONS_PER_BATCH):
            batch = words.values[start : start + _POSITIONS_PER_BATCH + max_size]
            windows = WindowFingerprints(self._features(batch), max_size)
            for size, (index, item_indices) in self.by_size.items():
                for positions, entries in index.search(windows.of_size(size - 1)):
                    rows = (
                        np.searchsorted(words.offsets, start + positions, "right") - 1
                    )
                    in_bounds = start + positions + size <= words.offsets[rows + 1]
                    pairs.update(
                        zip(
                            rows[in_bounds].tolist(),
                            item_indices[entries[in_bounds]].tolist(),
                        )
                    )
        return pairs

    def _key_holders(self, words: HashSequences) -> set[tuple[int, int]]:
        """Return (text, item) index pairs where one of the item's key shingles starts in the text."""
        positions, keys = search_sorted_keys(
            self.keys, sliding_hashes(words.values, self.shingle_words)
        )
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        return {
            (row, int(item_idx))
            for row, key in set(zip(rows.tolist(), keys.tolist()))
            for item_idx in self.key_owners[
                self.key_offsets[key] : self.key_offsets[key + 1]
            ]
        }


def _floor_window_size(num_words: int) -> int:
    """Return the largest window size that does not exceed ``num_words``."""
    size = 1
    while (next_size := math.ceil(size * WINDOW_SIZE_RATIO)) <= num_words:
        size = next_size
    return size


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each valid item's id, word hashes, distinct shingles and their IDF weights."""

    def hash_texts(texts: TextBatch) -> Columns:
        words = hash_words(texts)
        return words.to_arrow(), hash_shingles(words, shingle_words).to_arrow()

    distinct_df = benchmark.select("item_id", "text").distinct()
    items_df = materialize(
        annotate_documents(
            distinct_df, hash_texts, "words array<long>, shingles array<long>"
        )
        .filter(F.size("words") >= shingle_words)
        .select(
            "item_id", "words", "shingles", monotonically_increasing_id().alias("item")
        )
    )
    shingles_df = items_df.select(
        "item", explode(array_distinct("shingles")).alias("shingle")
    )
    weights_df = shingles_df.groupBy("shingle").agg(
        log1p(items_df.count() / count("*")).alias("weight")
    )
    weighted_shingles = collect_list(struct("shingle", "weight")).alias("weighted")
    joined_df = items_df.join(
        shingles_df.join(weights_df, "shingle").groupBy("item").agg(weighted_shingles),
        "item",
    )
    return materialize(
        joined_df.select("item_id", "words", "weighted.shingle", "weighted.weight")
    )


def _iter_item_blocks(
    items_df: DataFrame, block_words: int
) -> Iterator[list[BenchmarkItem]]:
    block, num_words = [], 0
    for item_id, words, shingles, weights in items_df.toLocalIterator():
        if block and num_words + len(words) > block_words:
            yield block
            block, num_words = [], 0
        words, shingles = (
            np.array(values).view(np.uint64) for values in (words, shingles)
        )
        order = np.argsort(shingles)
        block.append(
            BenchmarkItem(item_id, words, shingles[order], np.array(weights)[order])
        )
        num_words += len(words)
    if block:
        yield block
