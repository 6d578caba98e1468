"""Ingest: parse, validate, enrich and shard messages into the store."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from logweir.collection.archive import read_archive_files
from logweir.collection.parse import (
    count_parse_results,
    enrich,
    parse,
    rejected,
    filter_storable,
)
from logweir.schema import MESSAGE_SCHEMA, RECORD_COLUMNS
from logweir.scratch import materialize
from logweir.store.load_table import LoadTable, cached
from logweir.store.log_store import LogStore
from logweir.streaming.batches import start_foreach_batch

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counters for one load. A load retried after an interruption is reported again."""

    load: str
    input_rows: int
    valid_logs: int
    parse_errors: int
    bad_timestamps: int


def log_report(report: IngestReport) -> None:
    """Write a load's counters to the application log."""
    logger.info("%s", report)


def counters_table(store: LogStore) -> LoadTable:
    """Get or create the ``ingest_counters`` table, which has one row per load."""
    return LoadTable(store.dataset, "ingest_counters").create(
        "ingested_at timestamp, load string, input_rows bigint, valid_logs bigint, "
        "parse_errors bigint, bad_timestamps bigint"
    )


def ingest_batch(
    messages: DataFrame,
    store: LogStore,
    load_id: str,
    persist: Callable[[DataFrame], AbstractContextManager[DataFrame]] = cached,
) -> IngestReport:
    """Store accepted entries and quarantine rejected payloads. Idempotent per ``load_id``.

    ``messages`` needs a binary or text ``value``. Without ``message_id`` and ``publish_time``,
    rejected payloads are quarantined but cannot be repaired. ``persist`` caches or materializes
    the parsed rows for reuse across writes.
    """
    counters = counters_table(store)
    if counters.has_load(load_id):
        logger.warning("Skipping %s, which has been ingested already", load_id)
        row = (
            counters.read()
            .filter(col("load") == load_id)
            .drop("ingested_at", "load_id")
            .first()
        )
        return IngestReport(**row.asDict())

    messages = messages.withColumn("value", col("value").cast("binary"))
    parsed_df = enrich(parse(messages.to(MESSAGE_SCHEMA)))
    payload_if_rejected = when(col("reject_reason").isNotNull(), col("value"))
    with persist(parsed_df.withColumn("value", payload_if_rejected)) as batch:
        report = IngestReport(load_id, **count_parse_results(batch).first().asDict())
        store.append(filter_storable(batch).select(*RECORD_COLUMNS), load_id)
        if report.parse_errors or report.bad_timestamps:
            store.quarantine.append(rejected(batch), load_id)
    report_columns = [lit(value).alias(name) for name, value in asdict(report).items()]
    now = current_timestamp().alias("ingested_at")
    counters.append(store.spark.range(0, 1, 1, 1).select(now, *report_columns), load_id)
    return report


def start_ingest(
    messages: DataFrame,
    store: LogStore,
    checkpoint: str,
    every: str | None = None,
    report: Callable[[IngestReport], None] = log_report,
) -> StreamingQuery:
    """Ingest a stream of messages with exactly-once semantics across restarts.

    There is no watermark: entries go to their event-date partition however late they arrive.
    """

    def write_batch(batch: DataFrame, load_id: str) -> None:
        report(ingest_batch(batch, store, load_id))

    tables = [store.entries, store.quarantine, counters_table(store)]
    return start_foreach_batch(messages, checkpoint, write_batch, every, tables)


def backfill(store: LogStore, folder: str, load_id: str | None = None) -> IngestReport:
    """Recursively ingest a folder's archive files in one batch, with no route filter.

    The default load ID is derived from the folder path, so a failed backfill is safe to retry.
    Pass a different ``load_id`` to re-ingest the same folder.
    """
    lines = read_archive_files(store.spark, folder)
    load_id = load_id or f"backfill-{hashlib.sha256(folder.encode()).hexdigest()[:32]}"
    messages = lines.withColumnRenamed("line", "value")
    # Materialize to shared storage, since an archive can far exceed executor cache capacity.
    return ingest_batch(
        messages, store, load_id, lambda df: nullcontext(materialize(df))
    )
