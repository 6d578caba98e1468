"""Correlate logs and alerts with operator-reported outages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from logweir.functions.severity import is_error
from logweir.functions.text import non_empty
from logweir.functions.times import (
    MICROS,
    MINUTE,
    micros_between,
    period_start,
    slot_start,
)
from logweir.monitoring.series import count_per_slot
from logweir.operators.columns import with_labels
from logweir.operators.joins import interval_join
from logweir.operators.sequences import with_rolling_aggregates
from logweir.scratch import materialize


def join_active_outages(
    df: DataFrame, outages: DataFrame, time_col: str = "timestamp"
) -> DataFrame:
    """Join each row to every outage of its project that is active at ``time_col``."""
    return interval_join(
        df, outages, ["project_id"], time_col, "started_at", "ended_at"
    )


def join_overlapping_outages(
    windows: DataFrame, outages: DataFrame, period_s: int
) -> DataFrame:
    """Join each project's ``slot`` to every outage it overlaps, adding ``outage_id``."""
    has_duration = col("ended_at").isNull() | (col("ended_at") > col("started_at"))
    aligned_outages = outages.filter(has_duration).select(
        "outage_id",
        "project_id",
        period_start("started_at", period_s).alias("started_at"),
        "ended_at",
    )
    starts = windows.withColumn("_start", slot_start(col("slot"), period_s))
    return join_active_outages(starts, aligned_outages, "_start").select(
        *windows.columns, "outage_id"
    )


def outage_impact(logs: DataFrame, outages: DataFrame) -> DataFrame:
    """Count the project's entries, errors, failed traces and affected tenants during each outage."""
    outage_logs = join_active_outages(logs, outages.drop("cause"))
    impact = (
        with_labels(
            outage_logs.withColumn("labels", when(is_error(), col("labels"))), "tenant"
        )
        .groupBy("outage_id")
        .agg(
            count("*").alias("entries"),
            count_if(is_error()).alias("errors"),
            countDistinct(when(is_error(), non_empty("trace_id"))).alias(
                "failed_traces"
            ),
            countDistinct("tenant").alias("tenants"),
            F.min(when(is_error(), col("timestamp"))).alias("first_error_at"),
        )
    )
    return (
        outages.select("outage_id", "project_id")
        .join(impact, "outage_id", "left")
        .fillna(0, ["entries", "errors", "failed_traces", "tenants"])
    )


def detection_delay(
    incidents: DataFrame, outages: DataFrame, margin_s: int = 600
) -> DataFrame:
    """Return the number of matching incidents and the time to detect for each outage.

    Reported times are approximate, so the outage interval is padded by ``margin_s`` on both
    sides. A negative ``delay_s`` means that the alert fired before the reported start.
    """
    margin = timedelta(seconds=margin_s)
    padded_outages = outages.select(
        "outage_id",
        "project_id",
        (col("started_at") - margin).alias("started_at"),
        (col("ended_at") + margin).alias("ended_at"),
    )
    alerts = (
        join_active_outages(incidents, padded_outages, "opened_at")
        .groupBy("outage_id")
        .agg(count("*").alias("incidents"), F.min("opened_at").alias("detected_at"))
    )
    return (
        outages.select("outage_id", "project_id", "started_at")
        .join(alerts, "outage_id", "left")
        .fillna(0, ["incidents"])
        .withColumn("delay_s", micros_between("started_at", "detected_at") / MICROS)
    )


def backtest(
    logs: DataFrame,
    outages: DataFrame,
    thresholds_pct: Sequence[int] = (5, 10, 20, 50),
    durations_min: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Backtest each combination of error-rate threshold and duration against reported outages.

    The logs are scanned once for the whole parameter grid. An alert fires in a given minute if
    its trailing window has no gaps and the window's minimum error rate exceeds the threshold.
    """
    grid = array(
        *(
            struct(lit(pct).alias("threshold_pct"), lit(minutes).alias("duration_min"))
            for pct in thresholds_pct
            for minutes in durations_min
        )
    )
    breaching = (
        count_per_slot(logs.filter(col("project_id").isNotNull()), ["project_id"])
        .withColumn("pct", 100 * col("errors") / col("entries"))
        .filter(col("pct") > min(thresholds_pct))
    )
    rolling_aggs = {f"minutes_{n}": (count("*"), n) for n in durations_min}
    rolling_aggs |= {f"lowest_{n}": (F.min("pct"), n) for n in durations_min}
    min_pcts = {
        n: when(col(f"minutes_{n}") == n, col(f"lowest_{n}")) for n in durations_min
    }
    sustained_pct = coalesce(
        *(when(col("duration_min") == n, min_pct) for n, min_pct in min_pcts.items())
    )
    grid_keys = ["threshold_pct", "duration_min"]
    firing = materialize(
        with_rolling_aggregates(breaching, ["project_id"], "slot", rolling_aggs)
        .select("*", inline(grid))
        .filter(sustained_pct > col("threshold_pct"))
        .select(*grid_keys, "project_id", "slot")
    )
    firing_counts = firing.groupBy(*grid_keys).agg(count("*").alias("firing_minutes"))
    true_positives = (
        join_overlapping_outages(firing, outages, MINUTE)
        .groupBy(*grid_keys)
        .agg(
            countDistinct("project_id", "slot").alias("true_minutes"),
            countDistinct("outage_id").alias("outages_caught"),
        )
    )
    grid_df = logs.sparkSession.range(0, 1, 1, 1).select(inline(grid))
    return (
        grid_df.join(firing_counts, grid_keys, "left")
        .join(true_positives, grid_keys, "left")
        .fillna(0)
    )
