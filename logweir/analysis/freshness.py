"""Data freshness reports: ingestion lag, late-arriving data, source coverage and logging gaps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from logweir.functions.times import DAY, MICROS, as_utc, micros_between, slot, utc_day
from logweir.operators.percentiles import exact_percentiles


def ingest_lag(logs: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion lag per project, in microseconds."""
    lag_us = micros_between("timestamp", "ingestion_time")
    return exact_percentiles(
        logs.filter(col("ingestion_time").isNotNull()),
        ["project_id"],
        lag_us,
        percents={"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100},
        counts={"entries": count("*"), "ahead": count_if(lag_us < 0)},
    )


def late_partitions(logs: DataFrame, completeness_pct: int = 99) -> DataFrame:
    """Count late rows per day and find when ingestion reached ``completeness_pct`` percent.

    A row is late if it was ingested on a later UTC day than its event time.
    """
    day_start_us = unix_date("log_date").cast("long") * DAY * MICROS
    daily = exact_percentiles(
        logs.withColumn("log_date", utc_day()),
        ["log_date"],
        unix_micros("ingestion_time") - day_start_us,
        percents={"settled_at": completeness_pct, "last_ingestion": 100},
        counts={
            "entries": count("*"),
            "undated": count_if(col("ingestion_time").isNull()),
            "late": count_if(utc_day("ingestion_time") > col("log_date")),
        },
    )
    offset_cols = ("settled_at", "last_ingestion")
    return daily.withColumns(
        {c: timestamp_micros(day_start_us + col(c)) for c in offset_cols}
    )


def source_coverage(
    logs: DataFrame,
    projects: DataFrame,
    sinks: DataFrame,
    stale_before: date | datetime,
) -> DataFrame:
    """Classify projects in the logs or registry as unregistered, never_seen, stale or active."""
    activity = (
        logs.filter(col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(count("*").alias("entries"), F.max("timestamp").alias("last_seen"))
    )
    registered = projects.select("project_id", lit(True).alias("registered"))
    sink_counts = sinks.groupBy(col("source_project").alias("project_id")).agg(
        count("*").alias("sinks")
    )
    status = (
        when(col("registered").isNull(), "unregistered")
        .when(col("last_seen").isNull(), "never_seen")
        .when(col("last_seen") < as_utc(stale_before), "stale")
        .otherwise("active")
    )
    return (
        activity.join(registered, "project_id", "full")
        .join(sink_counts, "project_id", "left")
        .select("project_id", "entries", "last_seen", "sinks", status.alias("status"))
        .fillna(0, ["entries", "sinks"])
    )


def find_logging_gaps(logs: DataFrame, threshold_s: int = 1800) -> DataFrame:
    """Find gaps longer than ``threshold_s`` between a project's consecutive log entries.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps are sorted: at most 48 rows per project and day by default, regardless of log volume.
    """
    time_buckets = (
        logs.filter(col("project_id").isNotNull())
        .groupBy("project_id", slot("timestamp", threshold_s).alias("slot"))
        .agg(F.min("timestamp").alias("silent_until"), F.max("timestamp").alias("last"))
    )
    gap_start = lag("last").over(Window.partitionBy("project_id").orderBy("slot"))
    return (
        time_buckets.select(
            "project_id", gap_start.alias("silent_from"), "silent_until"
        )
        .withColumn("gap_us", micros_between("silent_from", "silent_until"))
        .filter(col("gap_us") > threshold_s * MICROS)
    )
