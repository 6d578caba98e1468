"""Helpers for building test input. All data is synthetic."""

from __future__ import annotations

import contextlib
import io
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.sources.tables import SCHEMAS, table_path

ORIGIN = datetime(2024, 4, 10, tzinfo=UTC)


class Crash(Exception):
    """Raised to simulate a process crash."""


def crash(*_, **__):
    raise Crash


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``ORIGIN``."""
    return ORIGIN + timedelta(**offset)


def make_record(
    timestamp: datetime | None = ORIGIN, labels: dict | None = None, **fields
) -> dict:
    """Build a ``stored_logs`` row."""
    defaults = {"severity": "INFO", "message": "ok", "project_id": "shop"}
    return {
        "timestamp": timestamp,
        "labels": json.dumps(labels or {}),
        **defaults,
        **fields,
    }


def make_payload(
    timestamp: datetime = ORIGIN,
    project: str | None = "shop",
    resource_type: str | None = "pubsub_topic",
    **keys,
) -> str:
    """Build a well-formed JSON log payload."""
    resource = {"type": resource_type, "labels": {"project_id": project}}
    return json.dumps(
        {"timestamp": timestamp.isoformat(), "resource": resource, **keys}
    )


def message(
    message_id: int, value: str | bytes, publish_time: datetime = ORIGIN
) -> dict:
    """Build a ``topic_messages`` row."""
    payload = value.encode() if isinstance(value, str) else value
    return {"message_id": message_id, "publish_time": publish_time, "value": payload}


def make_source_entry(
    entry_id: int, line: str, received_at: datetime = ORIGIN, source: str = "shop"
):
    """Build a ``source_entries`` row from a raw log line."""
    return dict(
        entry_id=entry_id, source_project=source, received_at=received_at, line=line
    )


def make_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame; ``schema`` is either an input table name or a DDL string."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def get_input_files(rows: DataFrame) -> set[Path]:
    """Return the local paths of a DataFrame's input files."""
    return {Path(unquote(urlparse(uri).path)) for uri in rows.inputFiles()}


def get_physical_plan(rows: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()


def _to_arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pa.Table:
    spark_schema = SCHEMAS.get(schema, schema)
    spark_schema = (
        StructType.fromDDL(spark_schema)
        if isinstance(spark_schema, str)
        else spark_schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
