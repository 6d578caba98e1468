"""Time series over log entries. Entries are pre-aggregated per period; only counts are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnan,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from logweir.functions.severity import is_error
from logweir.functions.times import HOUR, MINUTE, as_utc, slot, slot_end, slot_start
from logweir.operators.sequences import with_rolling_aggregates

HOURS_PER_WEEK = 168


def filter_by_resource_type(df: DataFrame, resource_type: str | None) -> DataFrame:
    """Filter by exact resource type, or return all rows if ``resource_type`` is None."""
    return (
        df
        if resource_type is None
        else df.filter(col("resource_type") == resource_type)
    )


def get_valid_readings(points: DataFrame, metric: str | None = None) -> DataFrame:
    """Drop metric points with a null or NaN reading, and optionally filter to one metric."""
    valid_points = points.filter(col("reading").isNotNull() & ~isnan("reading"))
    return (
        valid_points if metric is None else valid_points.filter(col("metric") == metric)
    )


def count_per_slot(
    logs: DataFrame, keys: Sequence[str], period_s: int = MINUTE
) -> DataFrame:
    """Count ``entries`` and ``errors`` per key and non-empty ``slot`` of ``timestamp``."""
    return logs.groupBy(*keys, slot("timestamp", period_s).alias("slot")).agg(
        count("*").alias("entries"), count_if(is_error()).alias("errors")
    )


def _window_bounds(period_s: int) -> tuple[Column, Column]:
    return (
        slot_start(col("slot"), period_s).alias("window_start"),
        slot_end(col("slot"), period_s).alias("window_end"),
    )


def entries_over_time(
    logs: DataFrame, resource_type: str | None = None, period_s: int = MINUTE
) -> DataFrame:
    """Count the entries in each non-empty tumbling window."""
    counts = count_per_slot(filter_by_resource_type(logs, resource_type), [], period_s)
    return counts.select(*_window_bounds(period_s), "entries")


def error_rate(
    logs: DataFrame, keys: Sequence[str] = ("project_id",), period_s: int = MINUTE
) -> DataFrame:
    """Compute the fraction of entries at ERROR or above, per key and non-empty tumbling window."""
    return count_per_slot(logs, keys, period_s).select(
        *keys,
        *_window_bounds(period_s),
        "errors",
        col("entries").alias("total"),
        (col("errors") / col("entries")).alias("rate"),
    )


def hourly_trend(
    logs: DataFrame, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Return gap-filled hourly counts per resource type, with a 24-hour mean and a one-week lag.

    Each series has one row per hour of the requested range, which bounds the window partition size.
    """
    start, end = as_utc(start), as_utc(end)
    first_hour = int(start.timestamp()) // HOUR
    last_hour = (int(end.timestamp()) - 1) // HOUR
    logs_in_range = logs.filter((col("timestamp") >= start) & (col("timestamp") < end))
    slot_window = Window.partitionBy("resource_type").orderBy("slot")
    # Each non-empty hour generates the missing hours after it; the first also fills the leading gap.
    hours = sequence(
        when(lag("slot").over(slot_window).isNull(), first_hour).otherwise(col("slot")),
        coalesce(lead("slot").over(slot_window) - 1, lit(last_hour)),
    )
    has_entries = col("hour") == col("slot")
    gap_filled = (
        count_per_slot(logs_in_range, ["resource_type"], HOUR)
        .withColumn("hours", hours)
        .withColumn("hour", explode("hours"))
        .withColumn("entries", when(has_entries, col("entries")).otherwise(0))
    )
    hour_window = Window.partitionBy("resource_type").orderBy("hour")
    return gap_filled.select(
        "resource_type",
        slot_start(col("hour"), HOUR).alias("hour_start"),
        "entries",
        avg("entries").over(hour_window.rowsBetween(-23, 0)).alias("mean_24h"),
        lag("entries", HOURS_PER_WEEK).over(hour_window).alias("week_before"),
    )


def budget_burn_rate(
    logs: DataFrame, budget_pct: float = 1, max_burn: float = 10
) -> DataFrame:
    """Return the minutes in which a project's 5-minute and 1-hour burn rates exceed ``max_burn``.

    A burn rate of 1 consumes exactly the error budget. The long window confirms that the burn is
    significant, and the short window that it is ongoing.
    """
    rolling_sums = {
        f"{column}_{period}": (F.sum(column), minutes)
        for column in ("errors", "entries")
        for period, minutes in (("5m", 5), ("1h", 60))
    }

    def burn_rate(period: str) -> Column:
        rate = 100 * col(f"errors_{period}") / (budget_pct * col(f"entries_{period}"))
        return rate.alias(f"burn_{period}")

    minute_counts = count_per_slot(
        logs.filter(col("project_id").isNotNull()), ["project_id"]
    )
    window_end = slot_end(col("slot")).alias("window_end")
    return (
        with_rolling_aggregates(minute_counts, ["project_id"], "slot", rolling_sums)
        .select(
            "project_id", window_end, "entries_1h", burn_rate("5m"), burn_rate("1h")
        )
        .filter(least("burn_5m", "burn_1h") > max_burn)
    )


def join_errors_with_metric(
    logs: DataFrame, points: DataFrame, metric: str = "cpu_load", max_age_min: int = 10
) -> DataFrame:
    """Join per-minute error counts to the project's latest reading as of the end of that minute.

    This as-of join unions both sides and aggregates them to one row per project and minute, which
    avoids a range join between minutes and samples.
    """
    errors = logs.filter(is_error()).select(
        "project_id", slot("timestamp").alias("slot"), lit(1).alias("errors")
    )
    samples = get_valid_readings(points, metric).select(
        "project_id",
        slot("sampled_at").alias("slot"),
        struct("sampled_at", "reading").alias("sample"),
    )
    timeline = (
        errors.unionByName(samples, allowMissingColumns=True)
        .filter(col("project_id").isNotNull())
        .groupBy("project_id", "slot")
        .agg(count("errors").alias("errors"), F.max("sample").alias("sample"))
    )
    return (
        with_rolling_aggregates(
            timeline, ["project_id"], "slot", {"latest": (F.max("sample"), max_age_min)}
        )
        .filter(col("errors") > 0)
        .select(
            "project_id",
            slot_start(col("slot")).alias("window_start"),
            "errors",
            "latest.sampled_at",
            col("latest.reading").alias(metric),
        )
    )
