"""Detection and redaction of plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from logweir.llm import pii, queries
from logweir.llm.texts import TextBatch
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

TEXT_FRAGMENTS = [
    *"a@.+-_% (0é",
    "255",
    "256",
    "0007",
    "1.2.",
    "a@b.c",
    "4111 1111 ",
    "1111 1111",
    "+1415",
]


def find_reference_spans(text):
    """Return (kind, start, end) PII spans using a naive regex reference implementation."""
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                digit * 2 % 10 + digit // 5 for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def find_pii_spans(text):
    return [
        span
        for _, _, spans in pii._scan_batch(TextBatch(["ü\u200b", text]))
        for span in spans
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_plain_spans_match_regex_reference(text):
    assert [
        span[:3] for span in find_pii_spans(text) if not span.disguised
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane(AT)mail.example(.)org"),
        ("email", "jane dot doe at example dot com"),
        ("email", "jane.doe at example.com"),
        ("email", "jane @ example.com"),
        ("email", "jаnе＠ехаmрlе．com"),
        ("email", "ja\u200bne@\u200dexample.com"),
        ("email", "𝐣𝐚𝐧𝐞@example.com"),
        ("email", "jane&#64;example&#x2E;com"),
        ("email", "&#106;ane&commat;example&period;or&#103;"),
        ("email", "jane%40example%2Ecom"),
        ("ip", "l92.168.1O.1"),
        ("card", "4O12 8888 8888 l881"),
        ("phone", "+1 415 555 O132"),
        ("ip", "10[.]0[.]0[.]7"),
        ("ip", "one nine two dot one six eight dot zero dot one"),
        ("ip", "١٩٢.١٦٨.٠.١"),
        ("card", "four one one one 1111 1111 1111"),
        ("card", "４１１１‑１１１１‑１１１１‑１１１１"),
        ("phone", "plus one four one five five five five zero one three two"),
        ("phone", "+49 30 fünf fünf fünf 0132"),
    ],
)
def test_obfuscated_pii_span_maps_to_original_offsets(kind, disguised):
    text = f"😀 Wr\u00adite: {disguised}; thanks"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_pii_spans(text)
    ] == [(kind, disguised, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Buy it at example.com today.",
        "Il a 1O ans, lol; prices rose 5%40 times &#128512; &#0; &#9999999;",
        "Look at the dot on the map.",
        "One or two of them came at 5.30, plus one more.",
        "Someone weighs nineteen stones; version 1.2.3.",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_pii_spans(text) == []


def test_adjacent_numbers_are_detected_separately():
    numbers = ["+1 (415) 555-0132", "4111111111111111", "10.0.0.7", "4012888888881881"]
    text = " ".join(numbers)
    assert [text[span.start : span.end] for span in find_pii_spans(text)] == numbers


def test_adversarial_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "1.",
        "@",
        "a@",
        "+1",
        " ",
        "one ",
        " at a",
        "a dot ",
        "(",
        "+1(",
    ):
        find_pii_spans(fragment * 50_000 + " 1@")
    assert time.process_time() - start_time < 20


def test_detection_and_redaction_handle_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "x " * 300_000 + "bé.c@10.0.0.1 or jo [at] example.com!"]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "pii"
    ).withColumn("n_chars", lit(-1))
    assert list(map(len, collect_column(pii.find_pii(documents_df), "pii"))) == [
        0
    ] * len(EDGE_CASE_TEXTS) + [4]
    redacted_df = pii.redact_pii(documents_df, "n_chars")
    expected = "x " * 300_000 + "[EMAIL] or [EMAIL]!"
    assert redacted_df.columns == documents_df.columns
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            redacted_df.select("doc_id", "text", "n_chars")
        )
    ] == [
        *((text, -1) for text in EDGE_CASE_TEXTS),
        (expected, len(expected)),
    ]
    assert pii.find_pii(make_documents_df(spark, [])).collect() == []


def test_personal_data_query_reports_every_sample_document(spark, sample):
    texts = collect_column(queries.read(spark, sample.folder, "documents"), "text")
    rows = collect_sorted_tuples(queries.personal_data(spark, sample.folder))
    for text, row in zip(texts, rows, strict=True):
        spans = find_reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row[5] == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(row[6].split(",")) and bool(
            serialized_spans
        ) == bool(row[6])
