"""Streaming detection of readings that deviate from their series' moving average."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logweir.functions.times import slot, slot_start
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable
from logweir.streaming.batches import start_foreach_batch
from logweir.streaming.bundles import apply_with_bucketed_state, iter_series
from logweir.streaming.job import is_timely
from logweir.streaming.minutes import MinuteSeriesJob

_SERIES_KEY_SCHEMA = "resource_id bigint, metric string"


class MetricAnomalies(MinuteSeriesJob):
    """Flags minutes whose maximum reading is over ``sigmas`` standard deviations from the mean.

    The moving mean and variance are exponentially weighted, with weight ``smoothing`` for each new
    minute. The first ``warm_up`` minutes of a series are never flagged.
    """

    def __init__(
        self,
        dataset: Dataset,
        checkpoint: str,
        smoothing: float = 0.1,
        sigmas: float = 3,
        warm_up: int = 10,
    ):
        super().__init__(dataset, checkpoint, _SERIES_KEY_SCHEMA)
        self._detect = _make_anomaly_detector(smoothing, sigmas, warm_up)
        self.anomalies = LoadTable(dataset, "metric_anomalies").create(
            f"{_SERIES_KEY_SCHEMA}, window_start timestamp, reading double, expected double"
        )

    def _samples(self, stream: DataFrame) -> DataFrame:
        # Spark orders NaN above infinity, so this also drops NaN.
        is_finite = F.abs("reading") < math.inf
        return stream.where(is_finite & is_timely("sampled_at", "received_at")).select(
            *self.keys, col("sampled_at").alias("at"), col("reading").alias("value")
        )

    def _follow(
        self, minutes: DataFrame, checkpoint: str, every: str | None
    ) -> StreamingQuery:
        anomalies = apply_with_bucketed_state(
            minutes.select(*self.keys, (slot("window_end") - 1).alias("slot"), "max"),
            _SERIES_KEY_SCHEMA,
            self._detect,
            output_schema="slot long, reading double, expected double",
            state_schema="seen long, last_slot long, mean double, variance double",
            timeout=GroupStateTimeout.NoTimeout,
        ).withColumn("window_start", slot_start(col("slot")))
        return start_foreach_batch(
            anomalies, checkpoint, self.anomalies.append, every, [self.anomalies]
        )

    def read(self) -> DataFrame:
        return self.anomalies.read().drop("load_id")


def _make_anomaly_detector(smoothing: float, sigmas: float, warm_up: int) -> Callable:
    """Build the state function that detects anomalies in a bucket of series."""

    def detect_anomalies(
        _bucket: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ):
        series_stats = {
            key: stats for key, *stats in (state.get[0] if state.exists else ())
        }
        anomalies = []
        for key, minutes in iter_series(pd.concat(chunks), "slot", "max"):
            count, last_slot, mean, variance = series_stats.get(
                key, (0, None, 0.0, 0.0)
            )
            for minute, reading in minutes:
                if not count:
                    mean = reading
                elif minute <= last_slot:
                    continue
                delta = reading - mean
                if (
                    count >= warm_up
                    and variance > 0
                    and delta * delta > sigmas * sigmas * variance
                ):
                    anomalies.append((key, minute, reading, mean))
                mean += smoothing * delta
                variance = (1 - smoothing) * (variance + smoothing * delta * delta)
                count, last_slot = count + 1, minute
            series_stats[key] = count, last_slot, mean, variance
        state.update(([(key, *stats) for key, stats in series_stats.items()],))
        if anomalies:
            columns = ["series", "slot", "reading", "expected"]
            yield pd.DataFrame(anomalies, columns=columns, dtype=object)

    return detect_anomalies
