"""Publish application table rows as log messages."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_format,
    lit,
    struct,
    to_json,
)

from logweir.functions.text import non_empty
from logweir.session import validate_session_config
from logweir.sources.topic import Topic, to_messages

logger = logging.getLogger(__name__)

APPLICATION_RESOURCE_TYPE = "cloud_run_revision"


def build_envelope(resource_type: str = APPLICATION_RESOURCE_TYPE) -> Column:
    """Serialize an application record as a JSON envelope, preserving null fields."""
    severity = coalesce("log_level", lit("INFO"))
    placeholder = concat(lit("Sample "), severity, lit(" message from application"))
    trace = concat(lit("projects/"), "project_id", lit("/traces/"), "trace_hex")
    fields = struct(
        date_format("logged_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        severity.alias("severity"),
        coalesce(non_empty("message"), placeholder).alias("textPayload"),
        struct(
            lit(resource_type).alias("type"),
            struct("project_id", "service_name", "revision_name").alias("labels"),
        ).alias("resource"),
        struct("component", "version").alias("labels"),
        trace.alias("trace"),
        col("span_hex").alias("spanId"),
    )
    return to_json(fields, {"ignoreNullFields": "false"})


def publish_records(records: DataFrame, topic: Topic, load_id: str) -> int:
    """Publish one message per record, with no size limit or route filter, and return the count.

    Publishing is atomic and idempotent per ``load_id``. Failures are logged and re-raised, and the
    load can then be retried. Rerunning a successful load publishes nothing.
    """
    validate_session_config(records.sparkSession)
    if topic.has_load(load_id):
        return 0
    messages = to_messages(records, "project_id", "record_id", build_envelope())
    observation = Observation()
    try:
        topic.publish(
            messages.observe(observation, count("*").alias("published")), load_id
        )
    except Exception:
        logger.error("Publishing %s failed; none of its messages is visible", load_id)
        raise
    return observation.get["published"]
