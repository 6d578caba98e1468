"""Plans that replay historical input through streaming jobs, restarting between time slices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logweir.functions.times import as_utc
from logweir.monitoring.alerts import HIGH_ERROR_RATE, AlertPolicy
from logweir.plans.defaults import LAST_WEEK
from logweir.scratch import create_scratch_dir
from logweir.sources.replay import replay
from logweir.sources.tables import read_table, stream_table
from logweir.sources.topic import Topic
from logweir.store.dataset import Dataset
from logweir.streaming.alerts import LiveAlerts, LivePolicies
from logweir.streaming.anomalies import MetricAnomalies
from logweir.streaming.dedupe import Deduplicator
from logweir.streaming.forwarding import ForwardingDelay
from logweir.streaming.job import StreamingJob
from logweir.streaming.sessions import TraceSessions
from logweir.streaming.status import ProjectStatus
from logweir.streaming.windows import SlidingErrorRate, WindowCounts


def _create_workspace(spark: SparkSession) -> tuple[Dataset, str]:
    return Dataset.scratch(spark), create_scratch_dir(spark, "checkpoint")


def _run_to_completion(
    job: StreamingJob, folder: str, table: str = "topic_messages"
) -> DataFrame:
    for streams in replay(job.spark, folder, table, slice_rows=job.slice_rows):
        job.run(*streams)
    job.finish()
    return job.read()


def stream_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count streaming entries per resource type and minute."""
    return _run_to_completion(WindowCounts(*_create_workspace(spark)), folder)


def stream_sliding_error_rate(
    spark: SparkSession, folder: str, window_s: int = 300
) -> DataFrame:
    """Compute each project's error rate over a sliding window of the stream."""
    return _run_to_completion(
        SlidingErrorRate(*_create_workspace(spark), window_s), folder
    )


def stream_trace_sessions(
    spark: SparkSession, folder: str, gap_s: int = 300
) -> DataFrame:
    """Sessionize streaming entries by trace, with an inactivity gap of ``gap_s`` seconds."""
    return _run_to_completion(TraceSessions(*_create_workspace(spark), gap_s), folder)


def stream_dedupe(spark: SparkSession, folder: str, window_s: int = 600) -> DataFrame:
    """Deduplicate the stream, dropping redeliveries and repeats within ``window_s`` seconds."""
    output = Topic(spark, create_scratch_dir(spark, "topic"))
    return _run_to_completion(
        Deduplicator(*_create_workspace(spark), output, window_s), folder
    )


def stream_alerts(
    spark: SparkSession, folder: str, policy: AlertPolicy = HIGH_ERROR_RATE
) -> DataFrame:
    """Evaluate the error-rate policy on the message stream and return its incidents."""
    return _run_to_completion(LiveAlerts(*_create_workspace(spark), policy), folder)


def stream_policy_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate all multi-condition policies on the metric stream and return their incidents."""
    job = LivePolicies(
        *_create_workspace(spark), read_table(spark, folder, "alert_conditions")
    )
    return _run_to_completion(job, folder, "metric_points")


def stream_metric_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect streaming readings that deviate sharply from their series' running average."""
    return _run_to_completion(
        MetricAnomalies(*_create_workspace(spark)), folder, "metric_points"
    )


def stream_project_status(spark: SparkSession, folder: str) -> DataFrame:
    """Build the streaming status table with each project's owner, totals and latest entry."""
    job = ProjectStatus(
        *_create_workspace(spark), read_table(spark, folder, "source_projects")
    )
    job.run(stream_table(spark, folder, "topic_messages"))
    return job.read()


def stream_forward_delay(
    spark: SparkSession, folder: str, since: date = LAST_WEEK
) -> DataFrame:
    """Report each routed entry's forwarding latency to the central topic, or flag it as lost."""
    job = ForwardingDelay(*_create_workspace(spark))
    for messages, entries in replay(spark, folder, "topic_messages", "source_entries"):
        job.run(entries.filter(col("received_at") >= as_utc(since)), messages)
    return job.read()
