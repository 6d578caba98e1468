"""Plans for collecting logs from the sources and ingesting them into the store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from logweir.collection import audit, routing
from logweir.collection.archive import ARCHIVE_DAYS, Archive, write_archive_files
from logweir.collection.erasure import erase_tenants
from logweir.collection.ingest import backfill, start_ingest
from logweir.collection.parse import (
    count_parse_results,
    enrich,
    parse,
    rejected,
    filter_storable,
)
from logweir.collection.publish import build_envelope, publish_records
from logweir.collection.recovery import merge_replay, repair_quarantined_entries
from logweir.collection.routing import CENTRAL_ROUTE, Route
from logweir.functions.records import shard_of, shard_table_name
from logweir.functions.text import utf8_bytes
from logweir.functions.times import as_utc, utc_day
from logweir.plans.defaults import AS_OF, LAST_WEEK
from logweir.plans.shared import count_rows, build_scratch_store, resolve_output_path
from logweir.schema import ENTRY_COLUMNS, RECORD_COLUMNS
from logweir.scratch import materialize, create_scratch_dir
from logweir.sources.tables import read_table, stream_table
from logweir.sources.topic import Topic
from logweir.store.dataset import Dataset
from logweir.store.log_store import PARTITION_COLUMNS, LogStore
from logweir.store.retention import get_retention_cutoff


def parse_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ten entry fields from each well-formed message."""
    parsed = parse(_read_messages(spark, folder))
    return parsed.filter("well_formed").select("message_id", *ENTRY_COLUMNS)


def enrich_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each storable message's record and target table, as if ingested at publish time."""
    records = enrich(
        filter_storable(parse(_read_messages(spark, folder))), now=col("publish_time")
    )
    table_name = shard_table_name(shard_of()).alias("table_name")
    return records.select("message_id", *RECORD_COLUMNS, table_name)


def parse_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages that are valid, malformed or missing a usable timestamp."""
    return count_parse_results(parse(_read_messages(spark, folder)))


def source_fan_in(spark: SparkSession, folder: str) -> DataFrame:
    """Union collector, application and topic messages and count parse results by source and day."""
    sources = {
        "collectors": _entries(spark, folder).select(
            "received_at", col("line").cast("binary")
        ),
        "applications": read_table(spark, folder, "app_records").select(
            "logged_at", build_envelope().cast("binary")
        ),
        "topic": _read_messages(spark, folder).select("publish_time", "value"),
    }
    normalized = {name: df.toDF("arrived_at", "value") for name, df in sources.items()}
    merged = routing.fan_in(normalized, "intake").withColumn(
        "arrival_date", utc_day("arrived_at")
    )
    return count_parse_results(parse(merged), "intake", "arrival_date")


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine messages that cannot be stored and return them with their reject reasons."""
    size_bytes = utf8_bytes("value").alias("size_bytes")
    quarantined = _build_store_with_rejects(spark, folder).quarantine.read()
    return quarantined.select("message_id", "publish_time", size_bytes, "reject_reason")


def reject_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Move the quarantined entries that lack only a timestamp into the store."""
    return repair_quarantined_entries(_build_store_with_rejects(spark, folder))


def truncation_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much message text each project loses to truncation."""
    return audit.truncation_loss(_read_messages(spark, folder))


def envelope_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the envelope keys and JSON types that producers send, to detect schema drift."""
    return audit.profile_envelopes(_read_messages(spark, folder))


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the message stream into an empty store and return the stored rows."""
    messages = stream_table(spark, folder, "topic_messages")
    return _ingest_to_store(messages).read().drop("log_date")


def route_filter_report(
    spark: SparkSession, folder: str, route: Route = CENTRAL_ROUTE
) -> DataFrame:
    """Report what the route forwards and drops, by source and reason."""
    return routing.route_report(_entries(spark, folder), route)


def route_forward(
    spark: SparkSession, folder: str, route: Route = CENTRAL_ROUTE
) -> DataFrame:
    """Forward the source stream to a topic and return the forwarded entries."""
    forwarded = _forward_to_topic(spark, folder, route).read()
    return forwarded.select("source_project", col("value").cast("string").alias("line"))


def sink_fanout(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each source's entries to its sink destinations."""
    entries = _entries(spark, folder)
    sinks = read_table(spark, folder, "log_sinks")
    return routing.fan_out(entries, sinks, resolve_output_path(spark, output))


def publish_app_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the application records to a topic and return their payloads."""
    topic = Topic(spark, create_scratch_dir(spark, "topic"))
    publish_records(read_table(spark, folder, "app_records"), topic, "applications")
    return topic.read().select(
        col("origin_id").alias("record_id"),
        col("value").cast("string").alias("payload"),
    )


def collect_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Forward and publish logs to one topic, ingest it, and count the stored entries."""
    topic = _forward_to_topic(spark, folder, CENTRAL_ROUTE)
    publish_records(read_table(spark, folder, "app_records"), topic, "applications")
    return (
        _ingest_to_store(topic.stream())
        .read()
        .groupBy("project_id", "resource_type", "severity", "shard")
        .agg(count("*").alias("entries"), F.max("timestamp").alias("last_timestamp"))
    )


def forwarding_reconciliation(
    spark: SparkSession, folder: str, since: date = LAST_WEEK
) -> DataFrame:
    """Report routed entries that are missing or duplicated in the central topic."""
    recent = _entries(spark, folder).filter(col("received_at") >= as_utc(since))
    return audit.reconcile_forwarding(
        recent, read_table(spark, folder, "topic_messages")
    )


def raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the source stream and read the archive back."""
    archive = Archive(Dataset.scratch(spark))
    entries = stream_table(spark, folder, "source_entries")
    archive.start(entries, create_scratch_dir(spark, "checkpoint")).awaitTermination()
    return archive.read()


def archive_retention(
    spark: SparkSession, folder: str, as_of: date = AS_OF, days: int = ARCHIVE_DAYS
) -> DataFrame:
    """Archive all source entries, apply retention, and report before/after counts per partition."""
    archive = _build_archive(spark, folder)
    keys = ["source_project", "arrival_date"]
    stats_before = materialize(
        archive.read()
        .groupBy(*keys)
        .agg(
            count("*").alias("entries_before"),
            F.sum(utf8_bytes("line")).alias("bytes_before"),
        )
    )
    archive.expire(as_of, days)
    return (
        stats_before.withColumn(
            "expired", col("arrival_date") < get_retention_cutoff(as_of, days)
        )
        .join(count_rows(archive.read(), keys, "entries_after"), keys, "left")
        .fillna(0, ["entries_after"])
    )


def tenant_erasure(
    spark: SparkSession, folder: str, tenants: Sequence[str] = ("t2", "t15", "t42")
) -> DataFrame:
    """Erase tenants from a loaded store and archive, and report what was deleted and retained."""
    store = build_scratch_store(spark, folder)
    archive = _build_archive(spark, folder)
    return erase_tenants(store, archive, tenants, "trial")


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a loaded store from archived source lines and count rows added per partition."""
    store = build_scratch_store(spark, folder)
    archive_path = f"{create_scratch_dir(spark, 'archive')}/lines"
    write_archive_files(read_table(spark, folder, "source_entries"), archive_path)
    is_backfilled = col("load_id") == backfill(store, archive_path).load
    return (
        store.entries.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count_if(~is_backfilled).alias("rows_before"),
            count_if(is_backfilled).alias("rows_added"),
            count("*").alias("rows_after"),
        )
    )


def replay_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Replay messages into a loaded store and count inserted and skipped rows per day."""
    store = build_scratch_store(spark, folder)
    counts_before = materialize(count_rows(store.read(), ["log_date"], "rows_before"))
    merge_counts = merge_replay(_read_messages(spark, folder), store)
    return (
        count_rows(store.read(), ["log_date"], "rows_after")
        .join(counts_before, "log_date", "left")
        .join(merge_counts, "log_date", "left")
        .fillna(0)
        .select("log_date", "rows_before", "inserted", "skipped", "rows_after")
    )


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_entries")


def _build_archive(spark: SparkSession, folder: str) -> Archive:
    archive = Archive(Dataset.scratch(spark))
    archive.append(_entries(spark, folder), "history")
    return archive


def _forward_to_topic(spark: SparkSession, folder: str, route: Route) -> Topic:
    topic = Topic(spark, create_scratch_dir(spark, "topic"))
    checkpoint = create_scratch_dir(spark, "checkpoint")
    entries = stream_table(spark, folder, "source_entries")
    routing.start_forwarding(entries, topic, checkpoint, route).awaitTermination()
    return topic


def _ingest_to_store(messages: DataFrame) -> LogStore:
    spark = messages.sparkSession
    store = LogStore.create(Dataset.scratch(spark))
    start_ingest(
        messages, store, create_scratch_dir(spark, "checkpoint")
    ).awaitTermination()
    return store


def _build_store_with_rejects(spark: SparkSession, folder: str) -> LogStore:
    store = LogStore.create(Dataset.scratch(spark))
    store.quarantine.append(rejected(parse(_read_messages(spark, folder))), "history")
    return store
