"""Vectorised pre-tokenization of text batches for byte-level BPE."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from logweir.llm.arrays import concat_ranges
from logweir.llm.texts import TextBatch, to_code_points

# The split pattern of byte-level BPE vocabularies. ``PreTokenizer`` finds the same matches.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@dataclass
class PreTokenizer:
    """Splits texts into pre-tokens by character class, keeping special tokens intact."""

    classes: np.ndarray
    specials: Sequence[str] = ()

    @classmethod
    def probe(
        cls, match_fn: Callable[[str, str], str], specials: Sequence[str] = ()
    ) -> PreTokenizer:
        """Build from a tokenizer library's character classes, which vary by Unicode version.

        ``match_fn(character_class, text)`` returns the text's characters that are in the class.
        """
        code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
        all_chars = code_points.tobytes().decode("utf-32-le")
        classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}"),
            (_NUMBER, r"\p{N}"),
            (_SPACE, r"\s"),
        ):
            classes[to_code_points(match_fn(pattern, all_chars))] = char_class
        return cls(classes, tuple(specials))

    def split(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the pre-token byte offsets in ``texts.data`` and each text's offset into them."""
        offsets, start = [np.zeros(1, np.int64)], 0
        for batch in texts.portions():
            offsets.append(start + self._cuts(batch)[1:])
            start += len(batch.data)
        offsets = np.concatenate(offsets)
        return offsets, np.searchsorted(offsets, texts.offsets)

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        code_points = texts.code_points
        byte_offsets = np.flatnonzero(np.append((texts.data & 0xC0) != 0x80, True))
        specials = np.searchsorted(byte_offsets, self._special_spans(texts))
        hard_boundary = np.zeros(len(code_points) + 1, bool)
        hard_boundary[texts.char_offsets] = hard_boundary[specials] = True

        classes = self.classes.take(code_points)
        boundary = hard_boundary.copy()
        boundary[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        # Split off the last whitespace before a word, as its own pre-token or as the word's prefix.
        boundary[:-2] |= (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~hard_boundary[1:-1]
        )
        _split_contractions(code_points, hard_boundary, boundary)
        boundary[
            concat_ranges(specials[:, 0] + 1, specials[:, 1] - specials[:, 0] - 1)
        ] = False
        return byte_offsets[np.flatnonzero(boundary)]

    def _special_spans(self, texts: TextBatch) -> np.ndarray:
        spans, data = [], texts.data.tobytes()
        present = [
            special.encode() for special in self.specials if special.encode() in data
        ]
        if present:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(present, key=len, reverse=True)))
            )
            for start, end in pairwise(texts.offsets):
                spans += [match.span() for match in pattern.finditer(data, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2)


def _split_contractions(
    code_points: np.ndarray, hard_boundary: np.ndarray, boundary: np.ndarray
) -> None:
    """Move the boundary after a leading apostrophe to the end of its contraction, in place."""
    apostrophes = np.flatnonzero((code_points == ord("'")) & boundary[:-1])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~hard_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        boundary[starts + 1] = False
        boundary[starts + len(suffix) + 1] = True
