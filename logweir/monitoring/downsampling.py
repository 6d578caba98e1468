"""Downsample raw monitoring samples into per-minute, hourly and daily tables for dashboards."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, countDistinct, lit, struct

from logweir.functions.times import DAY, HOUR, MINUTE, as_utc, period_start, utc_day
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable, new_load_id

CHART_COLUMNS = ("project_id", "resource_type", "metric")
SERIES_COLUMNS = (*CHART_COLUMNS, "resource_id")

_CHART_SCHEMA = "project_id string, resource_type string, metric string"


def aggregate_by_minute(points: DataFrame) -> DataFrame:
    """Compute the sample count (``samples``) and mean (``value``) per series and minute.

    Rows are deduplicated by series and ``sampled_at``, keeping the last received finite reading
    (the largest on ties), so duplicates count once and corrections replace earlier readings.
    """
    latest_reading = F.max(struct("received_at", "reading"))["reading"]
    return (
        points.filter(F.abs("reading") < math.inf)
        .groupBy(*SERIES_COLUMNS, "sampled_at")
        .agg(latest_reading.alias("reading"))
        .groupBy(
            *SERIES_COLUMNS, period_start("sampled_at", MINUTE).alias("minute_start")
        )
        .agg(count("*").alias("samples"), avg("reading").alias("value"))
    )


def aggregate_by_period(minutes: DataFrame, period_s: int) -> DataFrame:
    """Roll up minute values across resources into longer periods, weighting each value equally."""
    start = period_start("minute_start", period_s).alias("period_start")
    return minutes.groupBy(*CHART_COLUMNS, start).agg(
        countDistinct("resource_id").alias("resources"),
        F.sum("samples").alias("samples"),
        count("*").alias("series_minutes"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


class MetricSeries:
    """The tables ``metric_minutes``, ``metric_hours`` and ``metric_days``, partitioned by day."""

    def __init__(self, dataset: Dataset):
        def create_table(name: str, columns_ddl: str) -> LoadTable:
            schema = f"{_CHART_SCHEMA}, {columns_ddl}, series_date date"
            return LoadTable(dataset, name, ["series_date"]).create(schema)

        minute_ddl = (
            "resource_id bigint, minute_start timestamp, samples bigint, value double"
        )
        period_ddl = (
            "period_start timestamp, resources bigint, samples bigint, series_minutes bigint, "
            "mean_value double, min_value double, max_value double"
        )
        self.minutes = create_table("metric_minutes", minute_ddl)
        self.hours = create_table("metric_hours", period_ddl)
        self.days = create_table("metric_days", period_ddl)

    def refresh(self, points: DataFrame, since: date | None = None) -> None:
        """Recompute day partitions from ``since`` onward (all by default), keeping earlier ones.

        ``points`` must contain every sample for those days. Rerun the refresh if it is interrupted.
        """
        recent = points.filter(col("sampled_at") >= as_utc(since)) if since else points
        minutes = _overwrite_day_partitions(
            self.minutes, aggregate_by_minute(recent), "minute_start", since
        )
        for table, period_s in ((self.hours, HOUR), (self.days, DAY)):
            _overwrite_day_partitions(
                table, aggregate_by_period(minutes, period_s), "period_start", since
            )

    def read(self) -> DataFrame:
        """Return the union of the hourly and daily series, labelled by a ``period`` column."""

        def read_with_period(table: LoadTable, period: str) -> DataFrame:
            df = table.read().drop("series_date", "load_id")
            value_cols = df.drop(*CHART_COLUMNS).columns
            return df.select(*CHART_COLUMNS, lit(period).alias("period"), *value_cols)

        return read_with_period(self.hours, "hour").union(
            read_with_period(self.days, "day")
        )


def _overwrite_day_partitions(
    table: LoadTable, df: DataFrame, time_col: str, since: date | None
) -> DataFrame:
    """Overwrite day partitions from ``since`` onward with ``df`` and read back the written rows."""
    old_parts = [
        part for parts in table.settled_steps(table.days(since=since)) for part in parts
    ]
    load_id = new_load_id("downsampled")
    table.replace(old_parts, df.withColumn("series_date", utc_day(time_col)), load_id)
    return table.read().filter(col("load_id") == load_id)
