"""Jobs that run against persistent topics and datasets. Each public function is a CLI command.

Streaming commands process the available input and exit, which suits scheduled runs. Set
``every`` to a trigger interval, such as '60 seconds', to keep them running.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.collection import ingest as ingestion
from logweir.collection import recovery, routing
from logweir.collection.archive import ARCHIVE_DAYS, ARCHIVE_TABLE, Archive
from logweir.collection.erasure import erase_tenants
from logweir.collection.publish import publish_records
from logweir.collection.routing import CENTRAL_ROUTE, Route
from logweir.functions.records import SHARDS
from logweir.monitoring.alerts import HIGH_ERROR_RATE, AlertPolicy
from logweir.monitoring.downsampling import MetricSeries
from logweir.sources.streams import MessageSource
from logweir.sources.tables import MAX_BATCH_BYTES, SCHEMAS, stream_parquet
from logweir.sources.topic import Topic
from logweir.store import maintenance, retention
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable
from logweir.store.log_store import ENTRIES_TABLE, LogStore
from logweir.store.ranged_sql import run_sql
from logweir.store.rollup import HourlyRollup
from logweir.streaming.alerts import LiveAlerts, LivePolicies
from logweir.streaming.anomalies import MetricAnomalies
from logweir.streaming.dedupe import Deduplicator
from logweir.streaming.forwarding import ForwardingDelay
from logweir.streaming.job import StreamingJob
from logweir.streaming.sessions import TraceSessions
from logweir.streaming.status import ProjectStatus
from logweir.streaming.windows import SlidingErrorRate, WindowCounts

logger = logging.getLogger(__name__)


def create_store(
    spark: SparkSession,
    dataset: Dataset,
    location: str | None = None,
    shards: int = SHARDS,
) -> None:
    """Create a dataset with empty shard tables."""
    LogStore.create(dataset.create(location), shards)


def forward(
    spark: SparkSession,
    sources: Sequence[str],
    topic: str,
    checkpoint: str,
    route: Route = CENTRAL_ROUTE,
    every: str | None = None,
) -> None:
    """Forward entries that match the route filter to a topic.

    Pass sources as PROJECT=FOLDER pairs, or as one folder whose rows include their source project.
    """
    entries = _read_source_streams(spark, sources)
    query = routing.start_forwarding(
        entries, Topic(spark, topic), checkpoint, route, every
    )
    query.awaitTermination()


def archive(
    spark: SparkSession,
    sources: Sequence[str],
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Write all source lines to the dataset's raw archive.

    Pass sources as PROJECT=FOLDER pairs, or as one folder whose rows include their source project.
    """
    Archive(dataset).start(
        _read_source_streams(spark, sources), checkpoint, every
    ).awaitTermination()


def publish(spark: SparkSession, records: str, topic: str, load_id: str) -> None:
    """Publish a Parquet table of application records to a topic."""
    published_count = publish_records(
        spark.read.parquet(records), Topic(spark, topic), load_id
    )
    logger.info("Published %d messages", published_count)


def fan_out(spark: SparkSession, entries: str, sinks: str, output: str) -> None:
    """Write source entries to one folder per destination in the sinks table."""
    routing.fan_out(spark.read.parquet(entries), spark.read.parquet(sinks), output)


def ingest(
    spark: SparkSession,
    source: MessageSource,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Parse, validate, enrich and shard a topic's messages into the store."""
    store = LogStore(dataset)
    messages = source.stream(spark)
    ingestion.start_ingest(messages, store, checkpoint, every).awaitTermination()


def ingest_lines(
    spark: SparkSession,
    folder: str,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Ingest the text files that arrive in a folder, with one JSON envelope per line."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    lines = reader.text(folder, recursiveFileLookup=True)
    ingestion.start_ingest(
        lines, LogStore(dataset), checkpoint, every
    ).awaitTermination()


def backfill(
    spark: SparkSession,
    archive_folder: str,
    dataset: Dataset,
    load_id: str | None = None,
) -> None:
    """Recursively ingest a folder's text files in one batch."""
    ingestion.log_report(ingestion.backfill(LogStore(dataset), archive_folder, load_id))


def load(spark: SparkSession, records: str, dataset: Dataset, load_id: str) -> None:
    """Append a Parquet table of processed log records to the store."""
    LogStore(dataset).append(spark.read.parquet(records), load_id)


def abandon_load(spark: SparkSession, dataset: Dataset, load_id: str) -> None:
    """Roll back an incomplete append to the store that will not be retried."""
    LogStore(dataset).entries.abandon(load_id)


def replay(spark: SparkSession, topic: str, dataset: Dataset) -> DataFrame:
    """Replay a topic, inserting only the entries missing from the store."""
    return recovery.merge_replay(Topic(spark, topic).read(), LogStore(dataset))


def repair(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Repair and store quarantined entries that lack only a valid timestamp."""
    return recovery.repair_quarantined_entries(LogStore(dataset))


def count(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Count the rows in each shard table."""
    return LogStore(dataset).shard_counts()


def scan(
    spark: SparkSession,
    dataset: Dataset,
    project_id: str | None = None,
    severity: str | None = None,
    resource_type: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Fetch matching records, pruning irrelevant shards, daily partitions and clusters."""
    return LogStore(dataset).scan(project_id, severity, resource_type, start, end)


def sql(
    spark: SparkSession,
    dataset: Dataset,
    statement: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Run SQL over the shard tables, pruning daily partitions to an optional time range.

    Use unqualified table names, as in: SELECT count(*) FROM real_time_logs_shard_1
    """
    return run_sql(LogStore(dataset), statement, start, end)


def erase(
    spark: SparkSession, dataset: Dataset, tenants: Sequence[str], request_id: str
) -> DataFrame:
    """Erase tenants' entries from the store, its quarantine and the archive. Stop ingest first."""
    return erase_tenants(LogStore(dataset), Archive(dataset), tenants, request_id)


def expire_partitions(
    spark: SparkSession,
    dataset: Dataset,
    as_of: datetime,
    days: int = retention.PARTITION_RETENTION_DAYS,
    dry_run: bool = False,
) -> None:
    """Drop the store's daily partitions that are past the retention period."""
    _log_expired(
        retention.expire_partitions(LogStore(dataset), as_of, days, dry_run), dry_run
    )


def expire_archive(
    spark: SparkSession,
    dataset: Dataset,
    as_of: datetime,
    days: int = ARCHIVE_DAYS,
    dry_run: bool = False,
) -> None:
    """Drop archive partitions whose arrival date is before the retention cutoff."""
    _log_expired(Archive(dataset).expire(as_of, days, dry_run), dry_run)


def expire_tables(
    spark: SparkSession,
    dataset: Dataset,
    as_of: datetime,
    days: int = retention.TABLE_RETENTION_DAYS,
    dry_run: bool = False,
) -> DataFrame:
    """Drop the dataset's unpartitioned tables created before the retention cutoff."""
    return retention.expire_tables(dataset, as_of, days, dry_run)


def expire_projects(
    spark: SparkSession,
    dataset: Dataset,
    register: str,
    as_of: datetime,
    max_days: int = retention.PARTITION_RETENTION_DAYS,
) -> DataFrame:
    """Delete expired rows using the per-project retention periods in a Parquet registry."""
    projects = spark.read.parquet(register)
    return retention.expire_by_project(LogStore(dataset), projects, as_of, max_days)


def compact(spark: SparkSession, dataset: Dataset, before: date) -> None:
    """Compact the store's daily partitions before a cutoff date into a few clustered files."""
    logger.info(
        "Compacted %d shard days", maintenance.compact(LogStore(dataset), before)
    )


def compact_archive(spark: SparkSession, dataset: Dataset, before: date) -> None:
    """Compact archive batches before a cutoff date into one load per source and day."""
    Archive(dataset).compact(before)


def consolidate(spark: SparkSession, dataset: Dataset, table: str) -> None:
    """Compact an auxiliary table, such as the quarantine, into a single load.

    Stop a streaming job before consolidating any of its tables.
    """
    if table.startswith((ENTRIES_TABLE, ARCHIVE_TABLE)):
        raise ValueError(
            "Use compact for the store itself, and compact-archive for the archive"
        )
    LoadTable.open(dataset, table).consolidate()


def remove_copies(
    spark: SparkSession, dataset: Dataset, since: date | None = None
) -> DataFrame:
    """Deduplicate the entries in the store."""
    return maintenance.remove_duplicates(LogStore(dataset), since)


def reshard(spark: SparkSession, dataset: Dataset, shards: int) -> None:
    """Redistribute the store across a new number of shards. Stop ingest first."""
    maintenance.reshard(LogStore(dataset), shards)


def upgrade_schema(spark: SparkSession, dataset: Dataset) -> None:
    """Add the record columns missing from an older store's schema."""
    logger.info("Added columns: %s", maintenance.upgrade_schema(LogStore(dataset)))


def rollup(spark: SparkSession, records: str, dataset: Dataset, number: int) -> None:
    """Merge a numbered load of log records into the hourly rollup."""
    HourlyRollup(dataset).merge(spark.read.parquet(records), number)


def downsample(
    spark: SparkSession, points: str, dataset: Dataset, since: date | None = None
) -> None:
    """Downsample a Parquet table of metric points to minute, hour and day resolution."""
    MetricSeries(dataset).refresh(spark.read.parquet(points), since)


def live_alerts(
    spark: SparkSession,
    source: MessageSource,
    dataset: Dataset,
    checkpoint: str,
    policy: AlertPolicy = HIGH_ERROR_RATE,
    every: str | None = None,
) -> None:
    """Evaluate the error-rate policy on a message stream and update its incidents."""
    _run(LiveAlerts(dataset, checkpoint, policy), [source.stream(spark)], every)


def live_policies(
    spark: SparkSession,
    points: str,
    conditions: str,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Evaluate a table of alert conditions on a folder of metric points and update incidents."""
    job = LivePolicies(dataset, checkpoint, spark.read.parquet(conditions))
    _run(job, [stream_parquet(spark, points, SCHEMAS["metric_points"])], every)


def live_counts(
    spark: SparkSession,
    source: MessageSource,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain entry counts per resource type and minute."""
    _run(WindowCounts(dataset, checkpoint), [source.stream(spark)], every)


def live_error_rate(
    spark: SparkSession,
    source: MessageSource,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain each project's error rate over a five-minute sliding window."""
    _run(SlidingErrorRate(dataset, checkpoint), [source.stream(spark)], every)


def live_sessions(
    spark: SparkSession,
    source: MessageSource,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Sessionize entries by trace and write each session when it closes."""
    _run(TraceSessions(dataset, checkpoint), [source.stream(spark)], every)


def live_status(
    spark: SparkSession,
    source: MessageSource,
    register: str,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain each project's status: owner, totals and latest entry."""
    job = ProjectStatus(dataset, checkpoint, spark.read.parquet(register))
    _run(job, [source.stream(spark)], every)


def live_dedupe(
    spark: SparkSession,
    source: MessageSource,
    output_topic: str,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Deduplicate one topic into another, dropping redeliveries and recently seen payloads."""
    job = Deduplicator(dataset, checkpoint, Topic(spark, output_topic))
    _run(job, [source.stream(spark)], every)


def live_forwarding_delay(
    spark: SparkSession,
    sources: Sequence[str],
    source: MessageSource,
    dataset: Dataset,
    checkpoint: str,
    route: Route = CENTRAL_ROUTE,
    every: str | None = None,
) -> None:
    """Record each routed entry's source-to-topic latency, or mark the entry as lost."""
    streams = [_read_source_streams(spark, sources), source.stream(spark)]
    _run(ForwardingDelay(dataset, checkpoint, route), streams, every)


def live_anomalies(
    spark: SparkSession,
    points: str,
    dataset: Dataset,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream a folder of metric points and record those that deviate sharply from their average."""
    stream = stream_parquet(spark, points, SCHEMAS["metric_points"])
    _run(MetricAnomalies(dataset, checkpoint), [stream], every)


def _read_source_streams(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    def read_stream(folder: str) -> DataFrame:
        return stream_parquet(spark, folder, SCHEMAS["source_entries"])

    if len(sources) == 1 and "=" not in sources[0].split("/")[0]:
        return read_stream(sources[0])
    pairs = (source.split("=", 1) for source in sources)
    return routing.fan_in({project: read_stream(folder) for project, folder in pairs})


def _run(job: StreamingJob, streams: Sequence[DataFrame], every: str | None) -> None:
    job.run(*streams, every=every)
    if every:
        job.spark.streams.awaitAnyTermination()


def _log_expired(partition_count: int, dry_run: bool) -> None:
    logger.info(
        "%s %d partitions", "Would drop" if dry_run else "Dropped", partition_count
    )
