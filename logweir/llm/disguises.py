"""Transducers that deobfuscate identifiers while tracking each character's source offsets."""

from __future__ import annotations

import html
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote

import numpy as np

from logweir.llm.texts import all_characters

# Cyrillic, Greek and punctuation homoglyphs that Unicode normalisation does not map to ASCII.
HOMOGLYPHS = {
    "аеорсухіјѕԁһӏԛԝкм": "aeopcyxijsdhlqwkm",
    "АВЕКМНОРСТУХІЈЅ": "ABEKMHOPCTYXIJS",
    "αικνορυχı": "aikvopuxi",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–—−。｡·": "------...",
}

# The words for 0 to 9 in English, German, Spanish and French, without accents.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier funf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zero un deux trois quatre cinq six sept huit neuf",
)

# A bare "at" is common in prose, so it only matches before a host with one of these TLDs.
COMMON_DOMAINS = (
    "com|org|net|edu|gov|info|biz|io|co|eu|uk|us|ca|au|de|fr|es|nl|ch|ru|cn|jp|br"
)

# Folding sentinels for invisible characters, letters with no ASCII equivalent, and anything else.
INVISIBLE = 0xFF
FOREIGN_LETTER = 0xE0
FOREIGN_SIGN = 0xBF

_DIGITS = {
    word: str(digit)
    for words in DIGIT_WORDS
    for digit, word in enumerate(words.split())
}
_SIGNS = {
    "plus": "+",
    "dash": "-",
    "dot": ".",
    "point": ".",
    "punkt": ".",
    "punto": ".",
}
_DIGIT = "|".join(_DIGITS)
_SIGN = "|".join(_SIGNS)
_NUMBER_WORD_PATTERN = rf"(?<![^\W\d])(?:{_DIGIT}|{_SIGN})(?![^\W\d])"
_NUMBER_RUN = re.compile(
    rf"{_NUMBER_WORD_PATTERN}(?:[ ,.()-]{{0,3}}(?:{_NUMBER_WORD_PATTERN}|[0-9]+))++",
    re.I,
)
_NUMBER_PIECE = re.compile(
    rf"({_NUMBER_WORD_PATTERN})(?:[ ,-]{{1,2}}(?={_NUMBER_WORD_PATTERN}|[0-9]))?", re.I
)

_BRACKETED_AT = r" ?[\[({<] ?(?:at|@|arroba|arobase) ?[\])}>] ?"
_OBFUSCATED_DOT = r" ?[\[({<] ?(?:dot|\.|point|punkt|punto) ?[\])}>] ?| dot "
_HOST = rf"(?:[a-z0-9-]{{1,63}}(?:\.|{_OBFUSCATED_DOT})){{1,8}}(?:{COMMON_DOMAINS})\b"
_AT = re.compile(rf"{_BRACKETED_AT}|(?: at |_at_| @ ?|@ )(?=({_HOST}))", re.I)
_DOT = re.compile(rf"(?<=\w)(?:{_OBFUSCATED_DOT})(?=\w)", re.I)
_MAILBOX_END = re.compile(r"(?:\w[._+]\w+|[a-z][0-9]+)\Z", re.I)
_COMPLETE_NUMBER = re.compile(
    r"(?<![0-9.])(?:[0-9]{14,19}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9])"
)

# HTML character references and URL escapes, and tokens made of digits and their homoglyphs.
_ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus);|%40|%2[Ee]"
)
_DIGIT_HOMOGLYPHS = {"O": "0", "o": "0", "I": "1", "l": "1"}
_HOMOGLYPH_NUMBER = re.compile(r"[0-9OoIl](?<!\w\w)[0-9OoIl]++(?!\w)")

# Folded text that does not match this RE2 pattern contains no identifier, plain or obfuscated.
PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|&commat;|\b(?:{_DIGIT})(?:[ ,.()-]|{_SIGN})+(?:{_DIGIT})\b"
    rf"|{_BRACKETED_AT}|(?:\.|{_OBFUSCATED_DOT})(?:{COMMON_DOMAINS})\b"
)

# (start, end, replacement): replace text[start:end] with a single character.
Edit = tuple[int, int, str]


@dataclass
class NormalisedText:
    """Normalised text whose character ``i`` maps to ``starts[i]:ends[i]`` in the source."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])

    def rewritten(self, edits: Iterable[Edit]) -> NormalisedText:
        """Apply ``edits``, which must be sorted and non-overlapping."""
        parts, cursor = [], 0
        keep_mask = np.ones(len(self.text), bool)
        ends = self.ends.copy()
        for start, end, replacement in edits:
            parts += self.text[cursor:start], replacement
            keep_mask[start + 1 : end], ends[start], cursor = False, ends[end - 1], end
        if not parts:
            return self
        return NormalisedText(
            "".join(parts) + self.text[cursor:], self.starts[keep_mask], ends[keep_mask]
        )


@cache
def folding_table() -> np.ndarray:
    """Build the ASCII folding table for all code points. This is the first, stateless transducer."""
    characters = all_characters()
    table = np.where(
        np.strings.isalpha(characters), FOREIGN_LETTER, FOREIGN_SIGN
    ).astype(np.uint8)
    table[:128] = np.arange(128)
    for code_point in (*range(128, 0x20000), *range(0xE0000, 0xE01F0)):
        character = chr(code_point)
        if unicodedata.category(character) in ("Cf", "Mn", "Me"):
            table[code_point] = INVISIBLE
        elif character.isdigit():
            table[code_point] = ord("0") + unicodedata.digit(character)
        elif unicodedata.decomposition(character):
            decomposed = unicodedata.normalize("NFKD", character)
            replacement = "".join(
                part for part in decomposed if not unicodedata.combining(part)
            )
            if len(replacement) == 1 and replacement.isascii():
                table[code_point] = ord(replacement)
    for homoglyphs, replacement in HOMOGLYPHS.items():
        table[list(map(ord, homoglyphs))] = list(replacement.encode())
    return table


def normalise(folded: np.ndarray) -> NormalisedText:
    """Apply the remaining transducers to text already mapped through ``folding_table``."""
    visible = np.flatnonzero(folded != INVISIBLE)
    normalised = NormalisedText(
        folded[visible].tobytes().decode("latin-1"), visible, visible + 1
    )
    for transducer in (
        _decode_escapes,
        _replace_digit_homoglyphs,
        _replace_spelled_digits,
        _deobfuscate_at_signs,
        _deobfuscate_dots,
        _separate_adjacent_numbers,
    ):
        normalised = normalised.rewritten(transducer(normalised.text))
    return normalised


def _decode_escapes(text: str) -> Iterator[Edit]:
    """Decode the HTML and URL escapes that web pages use to hide addresses from scrapers."""
    for match in _ESCAPE.finditer(text):
        character = html.unescape(unquote(match[0]))
        if len(character) == 1 and character.isascii():
            yield *match.span(), character


def _replace_digit_homoglyphs(text: str) -> Iterator[Edit]:
    """Replace O, o, I and l in tokens that have no other letters and are at least half digits."""
    for match in _HOMOGLYPH_NUMBER.finditer(text):
        positions = [
            pos for pos in range(*match.span()) if text[pos] in _DIGIT_HOMOGLYPHS
        ]
        if 2 * len(positions) <= len(match[0]):
            yield from (
                (pos, pos + 1, _DIGIT_HOMOGLYPHS[text[pos]]) for pos in positions
            )


def _replace_spelled_digits(text: str) -> Iterator[Edit]:
    """Convert runs with at least two spelled-out digits; a single one is treated as prose."""
    for run in _NUMBER_RUN.finditer(text):
        tokens = [
            (match, match[1].lower())
            for match in _NUMBER_PIECE.finditer(text, *run.span())
        ]
        if sum(word in _DIGITS for _, word in tokens) >= 2:
            for match, word in tokens:
                yield *match.span(), _DIGITS.get(word) or _SIGNS[word]


def _deobfuscate_at_signs(text: str) -> Iterator[Edit]:
    """Replace obfuscated at signs with "@".

    To avoid false positives such as "buy at example.com", a bare "at" also needs an obfuscated dot
    in the host or a preceding token that looks like an email local part.
    """
    for match in _AT.finditer(text):
        if (
            match[0] != " at "
            or _DOT.search(match[1])
            or _MAILBOX_END.search(text, max(match.start() - 64, 0), match.start())
        ):
            yield *match.span(), "@"


def _deobfuscate_dots(text: str) -> Iterator[Edit]:
    return ((*match.span(), ".") for match in _DOT.finditer(text))


def _separate_adjacent_numbers(text: str) -> Iterator[Edit]:
    """Replace spaces around a complete number with ";" so adjacent numbers do not match as one."""
    matches = _COMPLETE_NUMBER.finditer(text)
    boundaries = {pos for match in matches for pos in (match.start() - 1, match.end())}
    return (
        (pos, pos + 1, ";") for pos in sorted(boundaries) if text[pos : pos + 1] == " "
    )
