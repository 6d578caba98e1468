"""Schemas for messages and stored log records."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# A topic message. ``value`` is the raw payload, expected to be a JSON envelope.
MESSAGE_SCHEMA = (
    StructType()
    .add("message_id", LongType())
    .add("publish_time", TimestampType())
    .add("value", BinaryType())
)

# The ten fields parsed from an envelope. Together they form an entry's natural key.
ENTRY_SCHEMA = (
    StructType()
    .add("timestamp", TimestampType())
    .add("severity", StringType())
    .add("message", StringType())
    .add("resource_type", StringType())
    .add("project_id", StringType())
    .add("trace_id", StringType())
    .add("span_id", StringType())
    .add("labels", StringType())
    .add("resource_name", StringType())
    .add("source_location", StringType())
)

# A stored record: the entry fields plus ingestion time and pipeline version.
RECORD_SCHEMA = (
    StructType(list(ENTRY_SCHEMA))
    .add("ingestion_time", TimestampType())
    .add("pipeline_version", StringType())
)

ENTRY_COLUMNS = tuple(ENTRY_SCHEMA.names)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)

# Reject reasons, in validation order. All but the last are parse errors.
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
BAD_RESOURCE = "bad_resource"
BAD_TIMESTAMP = "bad_timestamp"
