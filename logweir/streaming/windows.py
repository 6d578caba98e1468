"""Streaming window aggregations for dashboards. A window is written as soon as it has an entry."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from logweir.collection.parse import parse, filter_storable
from logweir.functions.severity import is_error
from logweir.functions.times import MINUTE, utc_day
from logweir.schema import ENTRY_SCHEMA
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable, cached
from logweir.streaming.batches import start_foreach_batch
from logweir.streaming.job import (
    WATERMARK_DELAY,
    StreamingJob,
    is_timely,
    parse_timely_entries,
)

_WINDOW_COLUMNS = "window_start timestamp, window_end timestamp"
_HOUR_COLUMNS = "log_date date, hour int"
_HOUR_PARTITION_COLUMNS = ("log_date", "hour")


def _merge_windows(
    table: LoadTable, counts: DataFrame, agg_func: Callable[[str], Column], load_id: str
) -> None:
    """Upsert ``(key, window, *measures)`` rows, rewriting only the affected hourly partitions."""
    key, _, *measures = counts.columns
    updates = counts.select(
        key,
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *measures,
        utc_day("window.start").alias("log_date"),
        hour("window.start").alias("hour"),
    )
    merge_aggs = {name: agg_func(name) for name in measures}
    table.merge(updates, [key, "window_start", "window_end"], merge_aggs, load_id)


class WindowCounts(StreamingJob):
    """Counts entries per resource type and minute. Untimely entries go to a quarantine table.

    Each batch is parsed once, and its counts are merged into the affected hourly partitions. The
    table is the only state, so input may be out of order.
    """

    def __init__(self, dataset: Dataset, checkpoint: str):
        super().__init__(dataset, checkpoint)
        self.series = LoadTable(
            dataset, "entry_counts", _HOUR_PARTITION_COLUMNS
        ).create(
            f"resource_type string, {_WINDOW_COLUMNS}, entries bigint, {_HOUR_COLUMNS}"
        )
        self.untimely = LoadTable(dataset, "untimely_entries").create(
            f"message_id bigint, publish_time timestamp, {ENTRY_SCHEMA.toDDL()}"
        )

    def _start(
        self, messages: DataFrame, *, every: str | None
    ) -> Iterator[StreamingQuery]:
        tables = [self.series, self.untimely]
        yield start_foreach_batch(
            messages, f"{self.checkpoint}/counts", self._write, every, tables
        )

    def _write(self, messages: DataFrame, load_id: str) -> None:
        entry_struct = struct("message_id", "publish_time", *ENTRY_SCHEMA.names)
        untimely_entry = when(~is_timely(), entry_struct).alias("aside")
        with cached(
            filter_storable(parse(messages)).select(
                "resource_type", "timestamp", untimely_entry
            )
        ) as entries:
            counts = (
                entries.filter(isnull("aside"))
                .groupBy("resource_type", F.window("timestamp", f"{MINUTE} seconds"))
                .agg(count("*").alias("entries"))
            )
            _merge_windows(self.series, counts, F.sum, load_id)
            self.untimely.append(
                entries.dropna(subset="aside").select("aside.*"), load_id
            )

    def read(self) -> DataFrame:
        return self.series.read().drop(*_HOUR_PARTITION_COLUMNS, "load_id")


class SlidingErrorRate(StreamingJob):
    """Computes each project's error rate over a ``window_s`` window that slides every minute.

    Redelivered messages are deduplicated.
    """

    def __init__(self, dataset: Dataset, checkpoint: str, window_s: int = 300):
        super().__init__(dataset, checkpoint)
        self.window_s = window_s
        self.series = LoadTable(
            dataset, "sliding_error_rate", _HOUR_PARTITION_COLUMNS
        ).create(
            f"project_id string, {_WINDOW_COLUMNS}, total bigint, errors bigint, {_HOUR_COLUMNS}"
        )

    def _start(
        self, messages: DataFrame, *, every: str | None
    ) -> Iterator[StreamingQuery]:
        deliveries = parse_timely_entries(messages).select(
            "message_id", "timestamp", "project_id", is_error().alias("is_error")
        )
        window = F.window("timestamp", f"{self.window_s} seconds", f"{MINUTE} seconds")
        counts = (
            _drop_duplicates_within_batches(deliveries)
            .withWatermark("timestamp", WATERMARK_DELAY)
            .dropDuplicates(["message_id", "timestamp"])
            .groupBy("project_id", window)
            .agg(count("*").alias("total"), count_if("is_error").alias("errors"))
        )
        checkpoint = f"{self.checkpoint}/rates"
        yield start_foreach_batch(
            counts, checkpoint, self._write, every, [self.series], "update"
        )

    def _write(self, updates: DataFrame, load_id: str) -> None:
        """Upsert updated windows. Counts only increase, so the maximum is the latest value."""
        _merge_windows(self.series, updates, F.max, load_id)

    def read(self) -> DataFrame:
        windows = self.series.read().drop(*_HOUR_PARTITION_COLUMNS, "load_id")
        return windows.withColumn("rate", col("errors") / col("total"))


def _drop_duplicates_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, before any shuffle.

    Streaming deduplication has no map-side partial aggregation, so it would otherwise send every
    redelivery of a stuck message to a single task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())
