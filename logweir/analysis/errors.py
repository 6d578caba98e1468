"""Error reports: message patterns, retry bursts, source hotspots and release regressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from logweir.functions.severity import is_error
from logweir.functions.text import message_pattern, non_empty, parse_unsigned_int
from logweir.functions.times import DAY, MICROS, as_utc, slot
from logweir.functions.variants import string_at, text_at, type_at
from logweir.operators.columns import JSON_ROOT_PATH, with_json, with_labels
from logweir.operators.joins import null_safe_join, with_group_totals
from logweir.operators.sequences import merge_runs, with_previous_value
from logweir.scratch import materialize


def _errors_with_message(logs: DataFrame) -> DataFrame:
    return logs.filter(is_error() & col("message").isNotNull())


def top_patterns(logs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent error patterns per project, each with an example message.

    Spark keeps only the top-ranked rows of each partition before shuffling by project.
    """
    patterns = materialize(
        _errors_with_message(logs)
        .groupBy("project_id", message_pattern().alias("pattern"))
        .agg(
            count("*").alias("entries"),
            F.max("timestamp").alias("last_seen"),
            F.min("message").alias("example"),
        )
    )
    rank_window = Window.partitionBy("project_id").orderBy(desc("entries"), "pattern")
    ranked = patterns.withColumn("place", row_number().over(rank_window))
    totals = patterns.groupBy("project_id").agg(F.sum("entries").alias("of_project"))
    share = (col("entries") / col("of_project")).alias("share")
    return null_safe_join(
        ranked.filter(col("place") <= top_n), totals, ["project_id"]
    ).select("project_id", "place", "pattern", "entries", share, "last_seen", "example")


def find_new_error_patterns(logs: DataFrame, since: date | datetime) -> DataFrame:
    """Return the error patterns first seen in each project at or after ``since``.

    ``new_everywhere`` flags patterns that no project logged before ``since``.
    """
    since = as_utc(since)
    patterns = materialize(
        _errors_with_message(logs)
        .groupBy("project_id", message_pattern().alias("pattern"))
        .agg(F.min("timestamp").alias("first_seen"), count("*").alias("entries"))
    )
    return with_group_totals(
        patterns, ["pattern"], new_everywhere=F.min("first_seen") >= since
    ).filter(col("first_seen") >= since)


def detect_retry_bursts(
    logs: DataFrame, max_gap_s: int = 60, min_attempts: int = 5
) -> DataFrame:
    """Detect retry loops: an error repeated at distinct timestamps at most ``max_gap_s`` apart.

    Timestamps in the same ``max_gap_s`` time bucket always belong to the same burst, so merging
    buckets avoids sorting individual entries.
    """
    keys = ["project_id", "message"]
    timestamp_us = unix_micros("timestamp")
    time_buckets = (
        _errors_with_message(logs)
        .groupBy(*keys, slot("timestamp", max_gap_s))
        .agg(
            F.min(timestamp_us).alias("first"),
            F.max(timestamp_us).alias("last"),
            countDistinct("timestamp").alias("attempts"),
        )
    )
    bursts = merge_runs(
        time_buckets,
        keys,
        reach=col("last") + max_gap_s * MICROS,
        combine={"attempts": F.sum},
        keep=col("attempts") >= min_attempts,
        block_size=DAY * MICROS,
    )
    return bursts.select(
        *keys,
        timestamp_micros("first").alias("started_at"),
        timestamp_micros("last").alias("ended_at"),
        "attempts",
    )


def hotspots(logs: DataFrame) -> DataFrame:
    """Count errors and the affected projects and traces per source code location."""
    errors = with_json(logs.filter(is_error()), "at", col("source_location"))
    location = col("at")
    is_string_or_int = type_at(location, f"{JSON_ROOT_PATH}.line").isin(
        "STRING", "BIGINT"
    )
    line = when(is_string_or_int, text_at(location, f"{JSON_ROOT_PATH}.line"))
    return (
        errors.groupBy(
            string_at(location, f"{JSON_ROOT_PATH}.file").alias("file_name"),
            string_at(location, f"{JSON_ROOT_PATH}.function").alias("function_name"),
            parse_unsigned_int(line).alias("line_number"),
        )
        .agg(
            count("*").alias("errors"),
            countDistinct("project_id").alias("projects"),
            countDistinct(non_empty("trace_id")).alias("traces"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(col("file_name").isNotNull())
    )


def release_error_rates(logs: DataFrame) -> DataFrame:
    """Compute the error rate and first-seen time per project, component and version."""
    release_keys = ["project_id", "component", "version"]
    return (
        with_labels(logs.filter(col("project_id").isNotNull()), "component", "version")
        .dropna(subset=release_keys)
        .groupBy(*release_keys)
        .agg(
            F.min("timestamp").alias("first_seen"),
            count("*").alias("entries"),
            count_if(is_error()).alias("errors"),
        )
        .withColumn("rate", col("errors") / col("entries"))
    )


def release_regressions(
    logs: DataFrame, factor: float = 2, min_errors: int = 5
) -> DataFrame:
    """Flag versions whose error rate exceeds ``factor`` times the previous version's rate."""
    releases = with_previous_value(
        release_error_rates(logs).withColumn("release", struct("version", "rate")),
        ["project_id", "component"],
        order_by=["first_seen", "version"],
        block=slot("first_seen"),
        value="release",
        name="previous",
    )
    previous_cols = {
        f"previous_{name}": col("previous")[name] for name in ("version", "rate")
    }
    regressed = (col("errors") >= min_errors) & (
        col("rate") > factor * col("previous_rate")
    )
    return (
        releases.withColumns(previous_cols)
        .withColumn("regressed", coalesce(regressed, lit(False)))
        .drop("release", "previous")
    )
