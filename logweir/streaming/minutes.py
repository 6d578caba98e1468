"""Base class for streaming jobs that apply custom stateful processing to per-minute series."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logweir.functions.times import MINUTE
from logweir.sources.topic import Topic
from logweir.store.dataset import Dataset
from logweir.store.load_table import new_load_id
from logweir.streaming.batches import start_foreach_batch
from logweir.streaming.job import WATERMARK_DELAY, StreamingJob

# Each window in a batch stays in the aggregation state until the next batch, at about 260 bytes.
SLICE_ROWS_PER_CORE = 400_000


class MinuteSeriesJob(StreamingJob):
    """Runs two queries: one aggregates samples by minute, one processes finalized minutes in order.

    The first aggregates before the shuffle, so regardless of volume, the second receives at most
    one row per series and minute: the ``count``, ``sum`` and ``max`` of its values. The queries are
    separate because Spark does not support custom state downstream of a streaming aggregation.
    """

    def __init__(self, dataset: Dataset, checkpoint: str, key_schema: str):
        super().__init__(dataset, checkpoint)
        self.keys = StructType.fromDDL(key_schema).names
        self.minutes = Topic(
            self.spark,
            f"{checkpoint}/minutes",
            f"{key_schema}, window_end timestamp, count bigint, sum double, max double",
        )

    @property
    def slice_rows(self) -> int:
        return SLICE_ROWS_PER_CORE * self.spark.sparkContext.defaultParallelism

    @abstractmethod
    def _samples(self, stream: DataFrame) -> DataFrame:
        """Select the key columns, event time ``at`` and ``value`` from the timely input rows."""

    @abstractmethod
    def _follow(
        self, minutes: DataFrame, checkpoint: str, every: str | None
    ) -> StreamingQuery:
        """Start the downstream query that computes the result from finalized minutes."""

    def _start(
        self, stream: DataFrame, *, every: str | None
    ) -> Iterator[StreamingQuery]:
        minute_stats = (
            self._samples(stream)
            .withWatermark("at", WATERMARK_DELAY)
            .groupBy(*self.keys, window("at", f"{MINUTE} seconds"))
            .agg(
                count("*").alias("count"),
                F.sum("value").alias("sum"),
                F.max("value").alias("max"),
            )
        )
        checkpoint = f"{self.checkpoint}/reduce"
        yield start_foreach_batch(
            minute_stats, checkpoint, self._publish, every, [self.minutes]
        )
        yield self._start_following(every)

    def finish(self) -> None:
        """Flush and evaluate the open windows. Samples that arrive for them later are ignored."""
        if (state := self._open_groups("reduce")) is not None:
            self._publish(state.select("key.*", "value.*"), new_load_id("last"))
            self._start_following(every=None).awaitTermination()

    def _publish(self, minutes: DataFrame, load_id: str) -> None:
        self.minutes.publish(
            minutes.withColumn("window_end", col("window.end")), load_id
        )

    def _start_following(self, every: str | None) -> StreamingQuery:
        # Minutes are unordered within a load, so a load must not be split across batches.
        minutes = self.minutes.stream(batch_bytes=None)
        return self._follow(minutes, f"{self.checkpoint}/follow", every)
