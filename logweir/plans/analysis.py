"""Plans for analytical reports on stored logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logweir.analysis import (
    errors,
    freshness,
    labels,
    messages,
    services,
    traces,
    volume,
)
from logweir.plans.defaults import LAST_WEEK
from logweir.plans.shared import resolve_output_path
from logweir.sources.tables import read_table


def _read_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_logs")


def _read_projects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_projects")


def _read_service_calls(spark: SparkSession, folder: str) -> DataFrame:
    return services.extract_service_calls(
        _read_logs(spark, folder), _read_projects(spark, folder)
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's shard table and its share of that shard's volume."""
    return volume.shard_assignment(_read_logs(spark, folder))


def shard_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each shard's daily and peak write volume with its capacity."""
    return volume.shard_capacity(_read_logs(spark, folder))


def cost_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly volume and cost per cost centre."""
    return volume.chargeback(_read_logs(spark, folder), _read_projects(spark, folder))


def volume_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume by environment, resource type and level, including all subtotals."""
    return volume.breakdown(_read_logs(spark, folder), _read_projects(spark, folder))


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure ingestion lag per project."""
    return freshness.ingest_lag(_read_logs(spark, folder))


def late_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how long each daily partition keeps receiving late-arriving entries."""
    return freshness.late_partitions(_read_logs(spark, folder))


def source_coverage(
    spark: SparkSession, folder: str, stale_before: date = LAST_WEEK
) -> DataFrame:
    """Classify projects as unregistered, never logged, stale or active."""
    logs = _read_logs(spark, folder)
    sinks = read_table(spark, folder, "log_sinks")
    return freshness.source_coverage(
        logs, _read_projects(spark, folder), sinks, stale_before
    )


def silence_gaps(
    spark: SparkSession, folder: str, longer_than_s: int = 1800
) -> DataFrame:
    """Find gaps longer than ``longer_than_s`` seconds in each project's logs."""
    return freshness.find_logging_gaps(_read_logs(spark, folder), longer_than_s)


def label_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cardinality and most frequent value of each label key per project."""
    return labels.label_cardinality(_read_logs(spark, folder))


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail latency per component."""
    return labels.latency_percentiles(_read_logs(spark, folder))


def message_search(
    spark: SparkSession,
    folder: str,
    wanted: Sequence[str] = ("lease", "expired"),
    unwanted: Sequence[str] = ("dry",),
) -> DataFrame:
    """Find entries whose message contains the ``wanted`` terms and none of the ``unwanted`` ones."""
    matches = messages.search(_read_logs(spark, folder), wanted, unwanted)
    return matches.select("timestamp", "project_id", "severity", "trace_id", "message")


def frequent_messages(
    spark: SparkSession, folder: str, one_in: int = 1000
) -> DataFrame:
    """Return the most frequent log messages."""
    return messages.frequent_messages(_read_logs(spark, folder), one_in)


def top_error_patterns(spark: SparkSession, folder: str, places: int = 5) -> DataFrame:
    """Return the most frequent error patterns per project."""
    return errors.top_patterns(_read_logs(spark, folder), places)


def new_error_patterns(
    spark: SparkSession, folder: str, since: date = LAST_WEEK
) -> DataFrame:
    """Find each project's error patterns that were not seen before ``since``."""
    return errors.find_new_error_patterns(_read_logs(spark, folder), since)


def error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect retry loops, where the same error repeats many times in quick succession."""
    return errors.detect_retry_bursts(_read_logs(spark, folder))


def error_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source code locations that log errors."""
    return errors.hotspots(_read_logs(spark, folder))


def release_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each version's error rate with that of the previous version."""
    return errors.release_regressions(_read_logs(spark, folder))


def trace_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trace's size, duration and first failure."""
    return traces.summarize_traces(_read_logs(spark, folder))


def failed_trace_context(
    spark: SparkSession, folder: str, lead_s: int = 60
) -> DataFrame:
    """Return the entries leading up to the first error in each failed trace."""
    return traces.failure_context(_read_logs(spark, folder), lead_s)


def span_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each span's root and depth, and flag orphaned or cyclic spans."""
    return traces.resolve_span_trees(_read_logs(spark, folder))


def trace_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group traces that triggered one another."""
    return traces.families(_read_logs(spark, folder))


def trace_sampling(
    spark: SparkSession, folder: str, keep_one_in: int = 10, output: str | None = None
) -> DataFrame:
    """Write all failed traces and a sample of successful ones, and return the sampling decisions."""
    return traces.sample(
        _read_logs(spark, folder), resolve_output_path(spark, output), keep_one_in
    )


def approx_distinct_traces(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct traces per day, week and month."""
    output = resolve_output_path(spark, output)
    traces.build_daily_sketches(_read_logs(spark, folder)).write.parquet(output)
    return traces.estimate_distinct_traces(spark.read.parquet(output))


def service_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return caller-callee service pairs and how often their calls fail."""
    return services.dependencies(_read_service_calls(spark, folder))


def span_self_time(spark: SparkSession, folder: str) -> DataFrame:
    """Split each service's latency into self time and time spent waiting on downstream calls."""
    return services.latency_breakdown(_read_logs(spark, folder))


def blast_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Find the services that would be affected by an outage of each service."""
    return services.blast_radius(_read_service_calls(spark, folder))


def service_criticality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each service by how heavily the call graph depends on it."""
    return services.criticality(_read_service_calls(spark, folder))
