"""Streaming measurement of how long routed entries take to reach the central topic."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from logweir.collection.routing import CENTRAL_ROUTE, Route
from logweir.functions.text import payload_digest
from logweir.functions.times import MICROS
from logweir.operators.joins import salted_join
from logweir.operators.sequences import with_previous_value
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable, cached
from logweir.streaming.batches import start_foreach_batch
from logweir.streaming.job import StreamingJob

_ENTRY_COLUMNS = ("entry_id", "source_project", "digest", "at")


class ForwardingDelay(StreamingJob):
    """Matches each routed entry to the next message with the same payload within ``timeout_s``.

    A stream-stream join would pair every duplicate of a frequent line with every duplicate of its
    message, so this job does a forward as-of lookup per payload instead. Between batches it stores
    the entries that are still ``waiting`` and the messages that a later entry could match, so
    either stream may run ahead of the other. Timestamps (``at``) are epoch microseconds.
    """

    def __init__(
        self,
        dataset: Dataset,
        checkpoint: str,
        route: Route = CENTRAL_ROUTE,
        timeout_s: int = 600,
    ):
        super().__init__(dataset, checkpoint)
        self.route = route
        self.timeout_us = timeout_s * MICROS
        self.delays = LoadTable(dataset, "forwarding_delays", ["waiting"]).create(
            "entry_id bigint, source_project string, digest binary, at bigint, delay_us bigint, "
            "waiting boolean"
        )
        self.matchable = LoadTable(dataset, "matchable_messages").create(
            "digest binary, at bigint"
        )

    def _start(
        self, entries: DataFrame, messages: DataFrame, *, every: str | None
    ) -> Iterator[StreamingQuery]:
        routed = self.route.select(entries).select(
            "entry_id",
            "source_project",
            payload_digest("line").alias("digest"),
            unix_micros("received_at").alias("at"),
        )
        published = messages.select(
            payload_digest("value").alias("digest"),
            unix_micros("publish_time").alias("at"),
        )
        events = routed.unionByName(published, allowMissingColumns=True)
        tables = [self.delays, self.matchable]
        yield start_foreach_batch(
            events, f"{self.checkpoint}/delays", self._write, every, tables
        )

    def _write(self, batch: DataFrame, load_id: str) -> None:
        waiting_parts = self.delays.settled_parts(waiting="true")
        matchable_parts = self.matchable.settled_parts()
        is_entry = col("entry_id").isNotNull()
        event_us = col("at")
        events = batch.unionByName(
            self.delays.read(waiting_parts).select(*_ENTRY_COLUMNS)
        ).unionByName(
            self.matchable.read(matchable_parts).drop("load_id"),
            allowMissingColumns=True,
        )
        with cached(batch):
            latest_entry_us, latest_message_us = events.agg(
                F.max(when(is_entry, event_us)), F.max(when(~is_entry, event_us))
            ).first()
            delays = self._delays(events)
            joined = salted_join(
                events.filter(is_entry), delays, ["digest", "at"], "left"
            )
            timed_out = coalesce(
                event_us + self.timeout_us < lit(latest_message_us), lit(False)
            )
            updates = joined.withColumn(
                "waiting", col("delay_us").isNull() & ~timed_out
            )
            self.delays.replace(waiting_parts, updates, load_id)

            can_match = ~is_entry & coalesce(
                event_us >= lit(latest_entry_us), lit(True)
            )
            self.matchable.replace(
                matchable_parts, events.filter(can_match).distinct(), load_id
            )

    def _delays(self, events: DataFrame) -> DataFrame:
        """Return the delay to the next message per payload and entry time, if within the timeout."""
        is_entry = col("entry_id").isNotNull()
        event_us = col("at")
        timeline = events.groupBy("digest", "at").agg(
            bool_or(is_entry).alias("has_entry"),
            F.max(when(~is_entry, event_us)).alias("published"),
        )
        event_s = floor(event_us / MICROS)
        return (
            with_previous_value(
                timeline,
                ["digest"],
                [event_us.desc()],
                event_s,
                "published",
                "published_next",
            )
            .withColumn("delay_us", coalesce("published", "published_next") - event_us)
            .filter(col("has_entry") & (col("delay_us") <= self.timeout_us))
            .select("digest", "at", "delay_us")
        )

    def read(self) -> DataFrame:
        """Return each routed entry. ``published_at`` and ``delay_us`` are null if unmatched."""
        return self.delays.read().select(
            "entry_id",
            "source_project",
            timestamp_micros("at").alias("received_at"),
            timestamp_micros(col("at") + col("delay_us")).alias("published_at"),
            "delay_us",
        )
