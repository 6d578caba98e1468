"""Python fallback parser for the few payloads that Spark's JSON parser cannot parse exactly.

Spark rejects valid JSON that exceeds its limits on nesting depth or on key, number and string
length. It also converts very large numbers to "Infinity" and sorts keys by UTF-16 code unit. All
other payloads are parsed entirely in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat_ws, octet_length, when

from logweir.functions import strict_json
from logweir.schema import BAD_JSON, BAD_RESOURCE, ENTRY_COLUMNS, NOT_OBJECT

_FIELDS = ("error", *ENTRY_COLUMNS)

# The shortest input that can exceed a Spark parser limit is a number with this many digits.
_MIN_PARSER_LIMIT = 1000

_HUGE_NUMBER = r"[:,\[]\s*+-?(?:\d{200}|[\d.]++[eE]\+?\d{3})"
_HIGH_BMP_CHAR = r"[\ue000-\uffff]"


def needs_fallback_parse(
    text: Column, error: Column, text_fields: list[Column]
) -> Column:
    """Check whether Spark may have misparsed a payload, given its ``error`` and parsed fields."""
    nested_json = concat_ws(
        "",
        *(
            when(field.startswith("{") | field.startswith("["), field)
            for field in text_fields
        ),
    )
    return when(
        error.isNull(), text.rlike(_HUGE_NUMBER) | nested_json.rlike(_HIGH_BMP_CHAR)
    ).when(error == BAD_JSON, octet_length(text) >= _MIN_PARSER_LIMIT)


def second_parse(text: Column) -> Column:
    """Return a struct of the parse ``error`` and the ten fields as strings; null for null input."""
    schema = ", ".join(f"{name} string" for name in _FIELDS)
    return arrow_udf(_parse_batch, schema)(text)


def parse_label_fallback(rejected_json: Column, key: str) -> Column:
    """Extract the string at ``key`` from labels that Spark rejected, if they are valid JSON."""

    def parse_labels(texts: pa.Array) -> pa.Array:
        return _parse_non_null(texts, lambda text: _parse_label(text, key), pa.string())

    return arrow_udf(parse_labels, "string")(
        when(octet_length(rejected_json) >= _MIN_PARSER_LIMIT, rejected_json)
    )


def _parse_batch(texts: pa.Array) -> pa.Array:
    return _parse_non_null(
        texts, _parse_envelope, pa.struct(dict.fromkeys(_FIELDS, pa.string()))
    )


def _parse_non_null(
    texts: pa.Array, parser: Callable[[str], object], dtype: pa.DataType
) -> pa.Array:
    is_non_null = texts.is_valid()
    parsed = [parser(text) for text in texts.drop_null().to_pylist()]
    indices = pc.if_else(
        is_non_null, pc.cumulative_sum(is_non_null.cast("int64"), start=-1), None
    )
    return pa.array(parsed, dtype).take(indices)


def _parse_label(text: str, key: str) -> str | None:
    try:
        labels = strict_json.read(text)
    except ValueError:
        return None
    value = labels.get(key) if isinstance(labels, dict) else None
    return _as_text(value) if type(value) is str else None


def _parse_envelope(text: str) -> dict[str, str | None]:
    try:
        envelope = strict_json.read(text)
    except ValueError:
        return {"error": BAD_JSON}
    if not isinstance(envelope, dict):
        return {"error": NOT_OBJECT}
    resource = envelope.get("resource", {})
    labels = resource.get("labels", {}) if isinstance(resource, dict) else None
    if not isinstance(labels, dict):
        return {"error": BAD_RESOURCE}
    return {
        "timestamp": _as_text(envelope.get("timestamp")),
        "severity": _as_text(envelope.get("severity", "INFO")),
        "message": _as_text(envelope.get("textPayload", envelope.get("message", ""))),
        "resource_type": _as_text(resource.get("type", "unknown")),
        "project_id": _as_text(labels.get("project_id", "unknown")),
        "trace_id": _as_text(envelope.get("trace")),
        "span_id": _as_text(envelope.get("spanId")),
        "labels": _as_text(envelope.get("labels", {}), quoted=True),
        "resource_name": _as_text(labels.get("container_name", "")),
        "source_location": _as_text(envelope.get("sourceLocation", {}), quoted=True),
    }


def _as_text(value: strict_json.Value, quoted: bool = False) -> str | None:
    """Convert a value to text. Unpaired surrogates, invalid in UTF-8, become '?' as in the JVM."""
    if value is None:
        return None
    text = value if isinstance(value, str) and not quoted else strict_json.write(value)
    return re.sub("[\ud800-\udfff]", "?", text)
