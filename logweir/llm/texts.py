"""Text batches stored as flat arrays, with word and shingle hashing."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from logweir.llm.arrays import (
    GOLDEN_GAMMA,
    hash_ranges,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Intermediate arrays use dozens of bytes per input byte, so texts are processed in chunks.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 4096

# Kana and Han characters are written without spaces; each one counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class TextBatch:
    """Non-null texts stored as a contiguous UTF-8 ``data`` buffer with byte ``offsets``."""

    def __init__(self, strings: pa.Array | pa.ChunkedArray | Sequence[str]):
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        if not isinstance(strings, pa.Array):
            strings = pa.array(strings, pa.large_string())
        self.strings = strings.cast(pa.large_string())
        self.data, self.offsets = to_byte_buffers(self.strings)

    def __len__(self) -> int:
        return len(self.strings)

    def portions(
        self, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
    ) -> Iterator[TextBatch]:
        """Yield chunks of whole texts within both limits. An oversized text gets its own chunk."""
        start = 0
        while start < len(self):
            rows_in_budget = (
                np.searchsorted(self.offsets, self.offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            count = int(np.clip(rows_in_budget, 1, max_rows))
            yield TextBatch(self.strings.slice(start, count))
            start += count

    @cached_property
    def code_points(self) -> np.ndarray:
        return to_code_points(str(self.data.data, "utf-8"))

    @cached_property
    def char_offsets(self) -> np.ndarray:
        """Text boundaries as offsets into ``code_points``."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        return self.offsets - np.searchsorted(continuations, self.offsets)


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a large string or large binary array."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a large binary array from bytes and offsets; the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return every code point as a string, for building lookup tables indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def folded_alphabet(digits: bool = True) -> np.ndarray:
    """Map each code point to a case-folded 16-bit symbol, or 0 for non-word characters."""
    characters = all_characters()
    symbols = characters.view(np.uint32).copy()
    uppercase = np.flatnonzero(np.strings.isupper(characters))
    symbols[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    is_word_char = (
        np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
    )
    return np.where(is_word_char, (symbols - 1) % 0xFFFF + 1, 0).astype(np.uint16)


def find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


@dataclass
class HashSequences:
    """One sequence of 64-bit hashes per text, stored as flat ``values`` and ``offsets``."""

    values: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))


def hash_words(texts: TextBatch) -> HashSequences:
    """Hash each alphanumeric word, ignoring case, whitespace and punctuation."""
    symbols = folded_alphabet().take(texts.code_points)
    cjk_indices = np.flatnonzero(
        (symbols >= _CJK_CODE_POINTS.start) & (symbols < _CJK_CODE_POINTS.stop)
    )
    boundaries = np.concatenate([texts.char_offsets, cjk_indices, cjk_indices + 1])
    starts, ends = find_runs(symbols != 0, boundaries)
    return HashSequences(
        hash_ranges(symbols, starts, ends), np.searchsorted(starts, texts.char_offsets)
    )


def sliding_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` values."""
    count = max(len(values) - size + 1, 0)
    hashes = values[:count].copy()
    for shift in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes += values[shift : shift + count]
    return mix64(hashes)


def hash_shingles(words: HashSequences, size: int) -> HashSequences:
    """Hash each text's ``size``-word shingles. A shorter text with any words gives one shingle."""
    lengths = np.diff(words.offsets)
    text_starts = words.offsets[:-1]
    padded = np.insert(words.values, np.repeat(words.offsets[1:], size - 1), 0)
    counts = np.maximum(lengths - size + 1, lengths > 0)
    shingle_starts = concat_ranges(
        text_starts + (size - 1) * np.arange(len(text_starts)), counts
    )
    return HashSequences(
        sliding_hashes(padded, size)[shingle_starts], lengths_to_offsets(counts)
    )
