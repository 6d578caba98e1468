"""Model log volume per project to detect hourly surges and forecast daily counts.

Outages and spikes are common in log history, so both models use medians for robustness.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from logweir.functions.times import HOUR, as_utc, slot_start, utc_day
from logweir.monitoring.series import HOURS_PER_WEEK, count_per_slot
from logweir.scratch import materialize, materialize_with_metrics

# A surge needs the minimum count. Given that, exceeding this multiple of the mean always qualifies.
MIN_SURGE_ENTRIES = 20
CERTAIN_SURGE_FACTOR = 10

# Surge threshold above the expected volume, in multiples of the project's typical deviation.
SURGE_DEVIATIONS = 6


def _hourly_counts(logs: DataFrame) -> DataFrame:
    counts = count_per_slot(
        logs.filter(col("project_id").isNotNull()), ["project_id"], HOUR
    )
    return counts.drop("errors").withColumn(
        "hour_of_week", pmod("slot", lit(HOURS_PER_WEEK))
    )


def learn_baselines(logs: DataFrame, until: date | datetime, baseline_dir: str) -> None:
    """Fit baselines on the hours before ``until`` and write two tables to ``baseline_dir``.

    ``projects`` holds each project's level and spread; ``week`` holds the shared weekly seasonality.
    """
    hourly_counts = materialize(
        _hourly_counts(logs.filter(col("timestamp") < as_utc(until)))
    )
    quantiles = percentile_approx("entries", [0.5, 0.9])
    hourly_counts.groupBy("project_id").agg(
        avg("entries").alias("usual"),
        quantiles[0].alias("median"),
        (quantiles[1] - quantiles[0]).alias("swing"),
    ).write.parquet(f"{baseline_dir}/projects")
    baselines = logs.sparkSession.read.parquet(f"{baseline_dir}/projects")
    capped_ratio = least(col("entries") / col("median"), lit(4.0))
    by_hour_of_week = hourly_counts.join(baselines, "project_id").groupBy(
        "hour_of_week"
    )
    by_hour_of_week.agg(avg(capped_ratio).alias("rhythm")).write.parquet(
        f"{baseline_dir}/week"
    )


def score_hours(
    logs: DataFrame,
    since: date | datetime,
    baseline_dir: str,
    alert_budget: float = 0.03,
) -> DataFrame:
    """Score non-empty hours from ``since`` onward against the saved baselines.

    The score is the ratio of an hour's volume to its threshold; a score above 1 is a surge. If
    volume shifts across all projects, thresholds are scaled up until only an ``alert_budget``
    fraction of hours exceeds them. Hours above the hard threshold are flagged regardless of budget.
    """
    read_parquet = logs.sparkSession.read.parquet
    entries = col("entries")
    expected = col("median") * coalesce("rhythm", lit(1.0))
    min_threshold = lit(MIN_SURGE_ENTRIES - 0.5)
    threshold = greatest(
        expected + SURGE_DEVIATIONS * greatest("swing", sqrt(expected)), min_threshold
    )
    hard_threshold = greatest(CERTAIN_SURGE_FACTOR * col("usual"), min_threshold)
    calibration_score = when(entries <= hard_threshold, entries / threshold)
    hourly_counts, metrics = materialize_with_metrics(
        _hourly_counts(logs.filter(col("timestamp") >= as_utc(since)))
        .join(read_parquet(f"{baseline_dir}/projects"), "project_id")
        .join(read_parquet(f"{baseline_dir}/week"), "hour_of_week", "left"),
        raise_by=greatest(
            percentile_approx(calibration_score, 1 - alert_budget), lit(1.0)
        ),
    )
    score = greatest(
        entries / threshold / metrics["raise_by"], entries / hard_threshold
    )
    return hourly_counts.select(
        "project_id",
        slot_start(col("slot"), HOUR).alias("hour_start"),
        "entries",
        "usual",
        expected.alias("expected"),
        score.alias("score"),
        (score > 1).alias("anomalous"),
    )


def forecast_week(
    logs: DataFrame,
    first_day: date,
    last_day: date,
    level_days: int = 56,
    min_pattern_days: int = 14,
) -> DataFrame:
    """Forecast each project's seven days after ``last_day`` using history since ``first_day``.

    The forecast is the project's median level times a trend and weekday pattern shared by all
    projects, or 0 if the project had no logs in the last week. The output also includes the
    ``actual`` count so far and ``week_before``, the seasonal naive baseline.

    The level uses only the last ``level_days`` days, since older data has little predictive value.
    The pattern is fitted on all days, but is flat with fewer than ``min_pattern_days``: trend and
    weekday effects cannot be separated with less than two weeks of data.
    """
    train_days = (last_day - first_day).days + 1
    day = col("day")
    start = as_utc(first_day)
    end = as_utc(last_day + timedelta(days=8))
    # Each project's array holds one count per day, so it stays small regardless of log volume.
    histories = (
        logs.filter(col("project_id").isNotNull())
        .filter((col("timestamp") >= start) & (col("timestamp") < end))
        .groupBy("project_id", datediff(utc_day(), lit(first_day)).alias("day"))
        .count()
        .groupBy("project_id")
        .agg(map_from_entries(collect_list(struct(day, "count"))).alias("by_day"))
        .filter(array_min(map_keys("by_day")) < train_days)
    )
    zero_filled = transform(
        sequence(lit(0), lit(train_days + 6)),
        lambda index: coalesce(try_element_at("by_day", index), lit(0)),
    )
    histories = materialize(histories.select("project_id", zero_filled.alias("counts")))

    train_counts = F.slice("counts", 1, train_days)
    capped_totals = (
        histories.select(
            (3 * _median(train_counts) + 3).alias("cap"), posexplode(train_counts)
        )
        .groupBy("pos")
        .agg(F.sum(least("col", "cap")))
    )
    daily_totals = [total for _, total in sorted(capped_totals.collect())]
    pattern = lit(
        _forecast_trend_and_seasonality(daily_totals, train_days + 7, min_pattern_days)
    )
    levels = transform(train_counts, lambda count, index: count / pattern[index])
    level = _median(F.slice(levels, -min(level_days, train_days), level_days))
    is_active = array_max(F.slice(train_counts, -min(7, train_days), 7)) > 0
    return (
        histories.withColumn("level", when(is_active, level).otherwise(0.0))
        .withColumn("day", explode(sequence(lit(train_days), lit(train_days + 6))))
        .select(
            "project_id",
            date_add(lit(first_day), day).alias("log_date"),
            col("counts")[day].alias("actual"),
            coalesce(get("counts", day - 7), lit(0)).alias("week_before"),
            (col("level") * pattern[day]).alias("forecast"),
        )
    )


def _median(values: Column) -> Column:
    return sort_array(values)[floor((size(values) - 1) / 2).cast("int")]


def _forecast_trend_and_seasonality(
    totals: list[int], num_days: int, min_days: int
) -> list[float]:
    """Fit a log-linear trend and weekday effects to the overall daily totals, then extrapolate."""
    if len(totals) < min_days:
        return [1.0] * num_days
    day = np.arange(num_days)
    design_matrix = np.column_stack([day / num_days, np.eye(7)[day % 7]])
    weights = np.linalg.lstsq(
        design_matrix[: len(totals)], np.log1p(totals), rcond=None
    )[0]
    return np.exp(design_matrix @ weights).tolist()
