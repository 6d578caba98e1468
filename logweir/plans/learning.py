"""Plans for model training and scoring."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from logweir.learning import clusters, outages, root_causes, severity, templates, volume
from logweir.learning.trace_anomalies import rank_traces
from logweir.plans.defaults import HISTORY_START, LAST_WEEK, TRAINING_END
from logweir.plans.shared import resolve_output_path
from logweir.sources.tables import read_table


def volume_anomalies(
    spark: SparkSession,
    folder: str,
    cutoff: date = TRAINING_END,
    output: str | None = None,
) -> DataFrame:
    """Fit per-project hourly volume baselines before ``cutoff`` and flag spikes from then on."""
    logs = read_table(spark, folder, "stored_logs")
    baselines_path = resolve_output_path(spark, output)
    volume.learn_baselines(logs, cutoff, baselines_path)
    return volume.score_hours(logs, cutoff, baselines_path)


def volume_forecast(
    spark: SparkSession,
    folder: str,
    first_day: date = HISTORY_START,
    week: date = LAST_WEEK,
) -> DataFrame:
    """Forecast each project's daily volume for the week that starts on ``week``."""
    logs = read_table(spark, folder, "stored_logs")
    return volume.forecast_week(logs, first_day, week - timedelta(days=1))


def outage_classifier(
    spark: SparkSession,
    folder: str,
    cutoff: date = TRAINING_END,
    output: str | None = None,
) -> DataFrame:
    """Train on outages before ``cutoff`` and score each subsequent five-minute window."""
    logs, reports = (
        read_table(spark, folder, name) for name in ("stored_logs", "outage_reports")
    )
    return outages.train_and_score(
        logs, reports, cutoff, resolve_output_path(spark, output)
    )


def severity_classifier(
    spark: SparkSession,
    folder: str,
    cutoff: date = TRAINING_END,
    output: str | None = None,
) -> DataFrame:
    """Train a severity classifier on messages before ``cutoff`` and classify subsequent ones."""
    logs = read_table(spark, folder, "stored_logs")
    return severity.train_and_classify(logs, cutoff, resolve_output_path(spark, output))


def service_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster services by their log level distribution."""
    return clusters.cluster_services(read_table(spark, folder, "stored_logs"))


def log_templates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each entry with its learned template and a JSON array of its parameters."""
    logs = read_table(spark, folder, "stored_logs")
    entries = logs.select("timestamp", "project_id", "severity", "trace_id", "message")
    output = resolve_output_path(spark, output)
    templates.learn_templates(logs).write.parquet(output)
    tagged = templates.assign_templates(entries, spark.read.parquet(output))
    return tagged.withColumn("parameters", to_json("parameters"))


def trace_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank traces by how anomalous their sequence of services and messages is."""
    logs = read_table(spark, folder, "stored_logs")
    return rank_traces(logs, templates.learn_templates(logs))


def root_cause_ranking(spark: SparkSession, folder: str, places: int = 5) -> DataFrame:
    """Rank services, releases and error patterns as likely root causes of each reported outage."""
    logs = read_table(spark, folder, "stored_logs")
    points = read_table(spark, folder, "metric_points")
    reports = read_table(spark, folder, "outage_reports")
    return root_causes.rank_root_causes(logs, points, reports, places)
