"""Batch and streaming readers for the platform's input tables, with explicit schemas."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweir.functions.records import DATED_VIEW, stored_between
from logweir.schema import MESSAGE_SCHEMA, RECORD_SCHEMA
from logweir.session import configure

SCHEMAS: dict[str, StructType | str] = {
    "topic_messages": MESSAGE_SCHEMA,
    "stored_logs": RECORD_SCHEMA,
    "source_entries": "entry_id bigint, source_project string, received_at timestamp, line string",
    "app_records": """
        record_id bigint, logged_at timestamp, log_level string, message string, project_id string,
        service_name string, revision_name string, component string, version string,
        trace_hex string, span_hex string""",
    "metric_points": """
        resource_id bigint, project_id string, resource_type string, metric string,
        sampled_at timestamp, reading double, received_at timestamp""",
    "source_projects": """
        project_id string, environment string, cost_center string, data_classification string,
        retention_days int""",
    "log_sinks": """
        sink_id bigint, source_project string, destination string, min_severity string,
        resource_types array<string>""",
    "alert_conditions": """
        condition_id bigint, policy_name string, resource_type string, metric string,
        threshold double, duration_s int""",
    "dataset_tables": "table_name string, created_at timestamp, is_partitioned boolean",
    "outage_reports": """
        outage_id bigint, project_id string, started_at timestamp, ended_at timestamp,
        cause string""",
}

DATASET_PREFIX = "dataset:"

# Maximum Parquet bytes per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def table_path(folder: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from a directory of tables, or from ``dataset:<database>``.

    ``dataset:<database>@<start>..<end>`` filters ``stored_logs`` to ``[start, end)`` and prunes
    date partitions outside that range. Either bound may be omitted.
    """
    if not folder.startswith(DATASET_PREFIX):
        return (
            configure(spark)
            .read.schema(SCHEMAS[name])
            .parquet(table_path(folder, name))
        )
    database, _, time_range = folder.removeprefix(DATASET_PREFIX).partition("@")
    if name != "stored_logs" or not time_range:
        return configure(spark).table(f"{database}.{name}")
    start, end = (
        datetime.fromisoformat(text) if text else None
        for text in time_range.split("..")
    )
    logs = configure(spark).table(f"{database}.{DATED_VIEW}")
    return logs.filter(stored_between(start, end)).drop("shard", "log_date")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the table ``name`` from a directory of tables. Row order is not guaranteed."""
    return stream_parquet(spark, table_path(folder, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet file, or a directory tree of incoming Parquet files, as a stream.

    Files are processed oldest first, up to ``batch_bytes`` per micro-batch. Callers that already
    publish files in bounded slices should pass None, so no slice is split across micro-batches.
    """
    # The file source rejects a single-file path unless it is given as a glob pattern.
    pattern = re.sub(r"(\w)$", r"[\1]", path.rstrip("/"))
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = configure(spark).readStream.schema(schema)
    return reader.options(recursiveFileLookup=True, **rate_limit).parquet(pattern)
