"""Parse raw payloads into flat log entries. Malformed payloads never fail a job.

All functions support both batch and streaming DataFrames. Each payload is parsed once in the JVM;
only payloads that hit that parser's limits fall back to a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    is_valid_utf8,
    isnull,
    lit,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import MapType, StructType

from logweir.collection.second_parse import needs_fallback_parse, second_parse
from logweir.functions.text import MAX_MESSAGE_CHARS, truncate
from logweir.functions.variants import has_key, json_at, decode_non_ascii
from logweir.operators.columns import JSON_ROOT_PATH, with_column_no_inline, with_json
from logweir.schema import BAD_JSON, BAD_RESOURCE, BAD_TIMESTAMP, BAD_UTF8, NOT_OBJECT

PIPELINE_VERSION = "1.0.0"

# String fields extracted in a single cast. A struct is null if its JSON value is not an object.
_ENVELOPE = """struct<
    timestamp: string, severity: string, textPayload: string, message: string, trace: string,
    spanId: string,
    resource: struct<type: string, labels: struct<project_id: string, container_name: string>>
>"""
_TEXT_PATHS = """
    severity textPayload message trace spanId
    resource.type resource.labels.project_id resource.labels.container_name""".split()

# Validate the format first, since Spark's cast also accepts a bare year or time of day.
_TIMESTAMP_FORM = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)


def _payload_as_text(rows: DataFrame, payload: str) -> Column:
    is_nested = isinstance(rows.schema[payload].dataType, (StructType, MapType))
    return to_json(payload) if is_nested else col(payload).cast("string")


def with_parsed_document(rows: DataFrame, payload: str = "value") -> DataFrame:
    """Add the parsed ``document`` and, unless the payload is one JSON value, a ``parse_error``."""
    text = _payload_as_text(rows, payload)
    error = when(~is_valid_utf8(text), BAD_UTF8).when(isnull("document"), BAD_JSON)
    return with_json(rows, "document", text).withColumn("parse_error", error)


def parse(rows: DataFrame, payload: str = "value") -> DataFrame:
    """Parse a text, binary or struct column into the ten entry fields plus validation columns.

    The fields are meaningful only if ``well_formed`` is true. ``reject_reason`` is null if the
    entry can be stored, which also requires a valid timestamp. Defaults apply only to missing
    keys: an explicit JSON null stays null.
    """
    document = col("document")

    def has_path(path: str) -> Column:
        return has_key(document, f"{JSON_ROOT_PATH}.{path}")

    def get_field(path: str) -> Column:
        return decode_non_ascii(col(f"_envelope.{path}"))

    def get_text(path: str, default: Column | str) -> Column:
        return coalesce(get_field(path), when(~has_path(path), default))

    def get_json(path: str) -> Column:
        return coalesce(
            json_at(document, f"{JSON_ROOT_PATH}.{path}"), when(~has_path(path), "{}")
        )

    def is_non_object(path: str) -> Column:
        return isnull(f"_envelope.{path}") & has_path(path)

    error = coalesce(
        "parse_error",
        when(isnull("_envelope"), NOT_OBJECT),
        when(
            is_non_object("resource") | is_non_object("resource.labels"), BAD_RESOURCE
        ),
    )
    fields = {
        "severity": get_text("severity", "INFO"),
        "message": get_text("textPayload", get_text("message", "")),
        "resource_type": get_text("resource.type", "unknown"),
        "project_id": get_text("resource.labels.project_id", "unknown"),
        "trace_id": get_field("trace"),
        "span_id": get_field("spanId"),
        "labels": get_json("labels"),
        "resource_name": get_text("resource.labels.container_name", ""),
        "source_location": get_json("sourceLocation"),
    }

    def resolve_field(name: str, jvm_value: Column) -> Column:
        return when(isnull("_second"), jvm_value).otherwise(col("_second")[name])

    payload_text = _payload_as_text(rows, payload)
    needs_fallback = needs_fallback_parse(
        payload_text, col("parse_error"), list(map(get_field, _TEXT_PATHS))
    )
    raw_timestamp = resolve_field("timestamp", col("_envelope.timestamp"))
    timestamp = when(
        raw_timestamp.rlike(_TIMESTAMP_FORM), raw_timestamp.try_cast("timestamp")
    )

    df = with_parsed_document(rows, payload)
    df = with_column_no_inline(
        df, "_envelope", try_variant_get(document, JSON_ROOT_PATH, _ENVELOPE)
    )
    df = with_column_no_inline(
        df, "_second", second_parse(when(needs_fallback, payload_text))
    )
    df = with_column_no_inline(df, "_error", resolve_field("error", error))
    df = with_column_no_inline(df, "timestamp", timestamp)
    timestamp_error = when(col("timestamp").isNull(), BAD_TIMESTAMP)
    return df.withColumns(
        {
            **{name: resolve_field(name, field) for name, field in fields.items()},
            "well_formed": col("_error").isNull(),
            "reject_reason": coalesce("_error", timestamp_error),
        }
    ).drop("document", "parse_error", "_envelope", "_second", "_error")


def filter_storable(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation and can be stored."""
    return parsed_df.filter(col("reject_reason").isNull())


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that failed validation."""
    return parsed_df.filter(col("reject_reason").isNotNull())


def count_parse_results(parsed_df: DataFrame, *keys: str) -> DataFrame:
    """Count parse results, optionally grouped by ``keys``.

    Well-formed entries without a usable timestamp count as valid but are not stored.
    """
    return parsed_df.groupBy(*keys).agg(
        count("*").alias("input_rows"),
        count_if("well_formed").alias("valid_logs"),
        count_if(~col("well_formed")).alias("parse_errors"),
        count_if(col("reject_reason") == BAD_TIMESTAMP).alias("bad_timestamps"),
    )


def truncate_messages(
    entries: DataFrame, max_chars: int = MAX_MESSAGE_CHARS
) -> DataFrame:
    """Truncate messages longer than ``max_chars``."""
    return entries.withColumn("message", truncate(col("message"), max_chars))


def add_ingestion_metadata(entries: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``ingestion_time`` (processing time by default) and ``pipeline_version``."""
    now = current_timestamp() if now is None else now
    return entries.withColumns(
        {"ingestion_time": now, "pipeline_version": lit(PIPELINE_VERSION)}
    )


def enrich(entries: DataFrame, now: Column | None = None) -> DataFrame:
    """Prepare entries for storage by truncating messages and adding ingestion metadata."""
    return add_ingestion_metadata(truncate_messages(entries), now)
