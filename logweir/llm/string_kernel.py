"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmark words.

Word similarity is based on shared subsequences of three symbols, including start and end markers.
Each skipped letter reduces a subsequence's weight without preventing a match, so "stuupid" and
"stpid" remain similar to "stupid".
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from logweir.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    run_offsets,
)
from logweir.llm.disguises import HOMOGLYPHS
from logweir.llm.texts import (
    TextBatch,
    all_characters,
    to_binary_array,
    to_byte_buffers,
    folded_alphabet,
)

SUBSEQUENCE_LENGTH = 3
DECAY = 0.75
MAX_SKIPPED = 2

# The normalized kernel is raised to this power to suppress weak similarity between unrelated words.
DEGREE = 3

# Longer sentences, such as lines without punctuation, are split into chunks of this many words.
MAX_SENTENCE_WORDS = 24

# Letter substitutes (leetspeak and homoglyphs) and word separators. Other symbols are ignored.
LOOKALIKES = {"013457@": "oieasta"} | HOMOGLYPHS
SEPARATORS = ",;:/|"

# This suffix marks a landmark as a stem, which has a start marker but no end marker.
OPEN_END = bytes(2)

_SUBSEQUENCE_OFFSETS = [
    (0, *rest)
    for rest in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPPED), SUBSEQUENCE_LENGTH - 1
    )
]
_GAP_WEIGHTS = DECAY ** np.arange(4, dtype=np.float32)
_CODE_BITS = 20
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_WORD_BATCH_SIZE = 1024


@dataclass
class Sentences:
    """The ``words`` of a batch of texts as 16-bit symbols, with sentence and text boundaries."""

    words: pa.Array
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Sentences:
        symbols, is_separator = _build_alphabet_tables()
        code_points = texts.code_points
        letters = symbols.take(code_points)
        letter_offsets = lengths_to_offsets(letters != 0)
        separators = np.flatnonzero(is_separator.take(code_points))
        ends_sentence = (code_points[separators] == ord("\n")) | np.isin(
            code_points[separators - 1], list(b".!?")
        )
        text_bounds = letter_offsets[texts.char_offsets]

        is_word_boundary = np.zeros(letter_offsets[-1] + 1, bool)
        is_word_boundary[letter_offsets[separators]] = is_word_boundary[text_bounds] = (
            True
        )
        _join_spaced_letters(is_word_boundary, text_bounds)
        word_bounds = np.flatnonzero(is_word_boundary)
        is_sentence_boundary = np.zeros_like(is_word_boundary)
        is_sentence_boundary[letter_offsets[separators[ends_sentence]]] = (
            is_sentence_boundary[text_bounds]
        ) = True

        sentence_bounds = np.flatnonzero(is_sentence_boundary[word_bounds])
        n_chunks = -(-np.diff(sentence_bounds) // MAX_SENTENCE_WORDS)
        starts = np.repeat(
            sentence_bounds[:-1], n_chunks
        ) + MAX_SENTENCE_WORDS * concat_ranges(0 * n_chunks, n_chunks)
        word_offsets = np.append(starts, sentence_bounds[-1])
        words = to_binary_array(letters[letters != 0].view(np.uint8), 2 * word_bounds)
        return cls(
            words, word_offsets, np.searchsorted(word_bounds[word_offsets], text_bounds)
        )

    def chosen(self, indices: np.ndarray) -> pa.Array:
        """Return the sentences at ``indices`` as lists of words."""
        lengths = np.diff(self.word_offsets)[indices]
        words = self.words.take(concat_ranges(self.word_offsets[indices], lengths))
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), words)


@dataclass
class Landmarks:
    """Reference words for kernel evaluation, with an inverted index of their subsequences."""

    words: list[bytes]

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_ids, hashes, weights = extract_subsequences(
            pa.array(self.words, pa.large_binary())
        )
        offsets = lengths_to_offsets(
            np.bincount(hashes, minlength=2**_CODE_BITS)
        ).astype(np.int32)
        order = np.argsort(hashes, kind="stable")
        return offsets, word_ids[order], weights[order]

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, with values in [0, 1]."""
        offsets, landmark_ids, landmark_weights = self._index
        word_ids, hashes, weights = extract_subsequences(words)
        starts = offsets.take(hashes)
        n_hits = offsets[1:].take(hashes) - starts
        postings = concat_ranges(starts, n_hits)
        products = np.zeros(len(words) * len(self.words), np.float32)
        indices = np.repeat(word_ids * len(self.words), n_hits) + landmark_ids.take(
            postings
        )
        np.add.at(
            products,
            indices,
            np.repeat(weights, n_hits) * landmark_weights.take(postings),
        )
        return math.prod([products.reshape(len(words), len(self.words))] * DEGREE)

    def sentence_kernel(self, sentences: pa.Array) -> np.ndarray:
        """Return one kernel row per sentence by summing the rows of its words."""
        rows = [np.zeros((0, len(self.words)), np.float32)]
        for start in range(0, len(sentences), batch_size := _WORD_BATCH_SIZE // 8):
            batch = sentences.slice(start, batch_size)
            words = batch.flatten().cast(pa.large_binary())
            offsets = batch.offsets.to_numpy()
            rows.append(
                reduce_segments(np.add, self.kernel(words), offsets - offsets[0])
            )
        return np.concatenate(rows)

    def weigh(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ weights`` in batches to avoid materializing the full matrix."""
        batches = (
            words.slice(i, _WORD_BATCH_SIZE)
            for i in range(0, len(words), _WORD_BATCH_SIZE)
        )
        return np.concatenate(
            [weights[:0], *(self.kernel(batch) @ weights for batch in batches)]
        )


def extract_subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word indices, subsequence hashes and weights, L2-normalized per word."""
    data, offsets = to_byte_buffers(words)
    word_bounds = np.concatenate([offsets[:-1], offsets[1:]]) // 2
    symbols = np.insert(data.view(np.uint16).astype(np.uint32), word_bounds, 2**16)
    word_ids = offsets_to_segment_ids(offsets // 2 + 2 * np.arange(len(offsets))) << (
        _CODE_BITS + 2
    )
    keep_mask = (symbols != 0) & (np.roll(symbols, 1) != 0)
    symbols = symbols[keep_mask] * _HASH_MULTIPLIERS[0]
    word_ids = word_ids[keep_mask]
    terms = (symbols ^ symbols >> 15) * _HASH_MULTIPLIERS[:, None]

    keys = []
    for positions in _SUBSEQUENCE_OFFSETS:
        span = positions[-1]
        count = max(len(symbols) - span, 0)
        hashes = sum(term[i : i + count] for term, i in zip(terms, positions)) >> (
            32 - _CODE_BITS
        )
        n_skipped = span + 1 - len(positions)
        same_word = word_ids[:count] == word_ids[span:]
        keys.append((word_ids[:count] | (hashes << 2 | n_skipped))[same_word])
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys >> 2)
    weights = reduce_segments(np.add, _GAP_WEIGHTS.take(keys & 3), runs)
    keys = keys[runs[:-1]] >> 2
    word_ids = keys >> _CODE_BITS
    norms = np.sqrt(np.bincount(word_ids, weights**2), dtype=np.float32)
    return word_ids, keys & (2**_CODE_BITS - 1), weights / norms.take(word_ids)


@cache
def _build_alphabet_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables for letter symbols (0 for non-letters) and word separators."""
    symbols = folded_alphabet(digits=False).copy()
    for lookalikes, letters in LOOKALIKES.items():
        symbols[list(map(ord, lookalikes))] = symbols[list(map(ord, letters))]
    is_separator = np.strings.isspace(all_characters())
    is_separator[list(map(ord, SEPARATORS))] = True
    return symbols, is_separator


def _join_spaced_letters(is_boundary: np.ndarray, text_bounds: np.ndarray) -> None:
    """Merge three or more consecutive single letters ("s t u p i d") into one word, in place."""
    is_interior = is_boundary.copy()
    is_interior[text_bounds] = False
    starts = np.flatnonzero(
        is_boundary[:-3] & is_interior[1:-2] & is_interior[2:-1] & is_boundary[3:]
    )
    is_boundary[starts + 1] = is_boundary[starts + 2] = False
