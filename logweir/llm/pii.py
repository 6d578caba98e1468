"""Find and redact e-mail addresses, IP addresses, card numbers and phone numbers.

The detectors run twice: on the raw text, and on a view in which homoglyphs, escapes, spelled-out
digits and obfuscated at signs and dots are normalised. Spans from the view are mapped back to
source offsets. All work is map-side and linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from logweir.llm.disguises import PREFILTER_PATTERN, INVISIBLE, folding_table, normalise
from logweir.llm.tasks import Columns, annotate_documents, unique_column_name
from logweir.llm.texts import TextBatch, to_binary_array

PII_KINDS = ("email", "ip", "card", "phone")

# An address is matched outwards from its @, so a long run of letters is scanned only once.
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_PART_REVERSE_PATTERN = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(documents: DataFrame) -> DataFrame:
    """Add a ``pii`` array of ``(kind, start, end, disguised)`` structs, sorted by start and kind.

    Plain spans are the leftmost, non-overlapping matches of each kind that pass validation: an IP
    address has octets up to 255, a card 14 to 19 digits that pass the Luhn check, and a phone
    number a plus sign and 10 to 15 digits. A ``disguised`` span is found only after normalisation.
    It may extend a plain span, but never replaces one.

    Null and empty texts give an empty array. Each row is scanned independently and in full; other
    columns are preserved unless one is named ``pii``.
    """

    def detect_batch(texts: TextBatch) -> Columns:
        spans_by_row = {row: spans for row, _, spans in _scan_batch(texts)}
        return [[spans_by_row.get(row, []) for row in range(len(texts))]]

    pii_schema = (
        "pii array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    return annotate_documents(documents, detect_batch, pii_schema)


def redact_pii(documents: DataFrame, length_column: str | None = None) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. ``length_column``, if given, is updated
    for redacted texts. Texts without PII, including nulls, and all other columns are unchanged.
    """

    def redact_batch(texts: TextBatch) -> Columns:
        redacted = {
            row: _redact_spans(text, spans)
            for row, text, spans in _scan_batch(texts)
            if spans
        }
        return [[redacted.get(row) for row in range(len(texts))]]

    redacted_col = unique_column_name("redacted")
    df = annotate_documents(documents, redact_batch, f"{redacted_col} string")
    if length_column:
        df = df.withColumn(length_column, coalesce(length(redacted_col), length_column))
    return df.withColumn("text", coalesce(redacted_col, "text")).drop(redacted_col)


def detect_plain_pii(text: str) -> Iterator[Span]:
    """Yield the unobfuscated PII spans in a text, grouped by kind."""
    last_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART_REVERSE_PATTERN.match(
            text, last_end, domain.start()
        ):
            yield Span("email", local_part.start(), last_end := domain.end())
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_valid_ipv4),
        ("card", _CARD_PATTERN, _is_valid_card),
        ("phone", _PHONE_PATTERN, _is_valid_phone),
    ):
        yield from (
            Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        )


def _scan_batch(texts: TextBatch) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans of each text that passes the batch regex prefilter."""
    folded = folding_table().take(texts.code_points)
    offsets = texts.char_offsets
    invisible = np.flatnonzero(folded == INVISIBLE)
    visible = to_binary_array(
        np.delete(folded, invisible), offsets - np.searchsorted(invisible, offsets)
    )
    for row in pc.indices_nonzero(
        pc.match_substring_regex(visible, PREFILTER_PATTERN)
    ).to_pylist():
        text, view = texts.strings[row].as_py(), normalise(
            folded[offsets[row] : offsets[row + 1]]
        )
        plain = set(detect_plain_pii(text))
        mapped = {
            Span(s.kind, *view.source_span(s.start, s.end))
            for s in detect_plain_pii(view.text)
        }
        spans = [*plain, *(span._replace(disguised=True) for span in mapped - plain)]
        yield row, text, sorted(
            spans, key=lambda s: (s.start, PII_KINDS.index(s.kind), s.end)
        )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span.start >= last_end:
            parts += text[last_end : span.start], f"[{span.kind.upper()}]"
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]


def _is_valid_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 14 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
