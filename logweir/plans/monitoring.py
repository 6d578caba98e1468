"""Plans for dashboards and alerts over historical logs and metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logweir.monitoring import alerts, outages, series
from logweir.monitoring.alerts import HIGH_ERROR_RATE, AlertPolicy
from logweir.monitoring.downsampling import MetricSeries
from logweir.plans.defaults import AS_OF, HISTORY_START
from logweir.sources.tables import read_table
from logweir.store.dataset import Dataset


def entries_over_time(
    spark: SparkSession,
    folder: str,
    resource_type: str = "gcs_bucket",
    period_s: int = 60,
) -> DataFrame:
    """Count entries of one resource type per tumbling window."""
    logs = read_table(spark, folder, "stored_logs")
    return series.entries_over_time(logs, resource_type, period_s)


def error_rate(spark: SparkSession, folder: str, period_s: int = 60) -> DataFrame:
    """Compute each project's error rate per tumbling window."""
    return series.error_rate(
        read_table(spark, folder, "stored_logs"), period_s=period_s
    )


def dashboard_trend(
    spark: SparkSession, folder: str, start: date = HISTORY_START, end: date = AS_OF
) -> DataFrame:
    """Build gap-filled hourly series per resource type with moving average and prior-week value."""
    return series.hourly_trend(read_table(spark, folder, "stored_logs"), start, end)


def metric_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Write minute, hourly and daily rollups of all metrics; return the hourly and daily rows."""
    rollups = MetricSeries(Dataset.scratch(spark))
    rollups.refresh(read_table(spark, folder, "metric_points"))
    return rollups.read()


def error_budget_burn(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minutes in which a project has a high error budget burn rate."""
    return series.budget_burn_rate(read_table(spark, folder, "stored_logs"))


def error_metric_context(spark: SparkSession, folder: str) -> DataFrame:
    """Join the latest CPU reading to each minute in which a project logged errors."""
    logs, points = (
        read_table(spark, folder, name) for name in ("stored_logs", "metric_points")
    )
    return series.join_errors_with_metric(logs, points)


def error_rate_alert(
    spark: SparkSession, folder: str, policy: AlertPolicy = HIGH_ERROR_RATE
) -> DataFrame:
    """Return the incidents raised by the error-rate policy."""
    return alerts.error_rate_incidents(read_table(spark, folder, "stored_logs"), policy)


def metric_incidents(
    spark: SparkSession,
    folder: str,
    metric: str = "error_ratio",
    policy: AlertPolicy = AlertPolicy(),
) -> DataFrame:
    """Return the incidents for one metric across all monitored resources."""
    return alerts.metric_incidents(
        read_table(spark, folder, "metric_points"), metric, policy
    )


def alert_sustained(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minutes in which each policy fires on each resource."""
    points = read_table(spark, folder, "metric_points")
    return alerts.firing_policies(points, read_table(spark, folder, "alert_conditions"))


def alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a grid of alert thresholds and durations against reported outages."""
    logs, reports = (
        read_table(spark, folder, name) for name in ("stored_logs", "outage_reports")
    )
    return outages.backtest(logs, reports)


def outage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize errors, failed requests and affected tenants for each reported outage."""
    logs, reports = (
        read_table(spark, folder, name) for name in ("stored_logs", "outage_reports")
    )
    return outages.outage_impact(logs, reports)


def policy_incidents(
    spark: SparkSession, folder: str, auto_close_s: int = 1800
) -> DataFrame:
    """Return the incidents for every policy in ``alert_conditions`` across all resources."""
    points = read_table(spark, folder, "metric_points")
    conditions = read_table(spark, folder, "alert_conditions")
    return alerts.policy_incidents(points, conditions, auto_close_s)


def outage_detection(
    spark: SparkSession, folder: str, policy: AlertPolicy = HIGH_ERROR_RATE
) -> DataFrame:
    """Report whether the error-rate policy detected each outage, and the detection delay."""
    incidents = error_rate_alert(spark, folder, policy)
    return outages.detection_delay(
        incidents, read_table(spark, folder, "outage_reports")
    )
