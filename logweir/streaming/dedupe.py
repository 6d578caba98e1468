"""Deduplicate redelivered messages and rapidly repeated payloads before ingestion."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, length, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.text import payload_digest
from logweir.functions.times import DAY, MICROS, slot
from logweir.operators.sequences import merge_runs
from logweir.sources.topic import Topic
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable, PartitionSpec, cached
from logweir.streaming.batches import start_foreach_batch
from logweir.streaming.job import StreamingJob

_SCHEMA = """
    digest binary, size_bytes bigint, first bigint, last bigint,
    kept struct<publish_time: timestamp, message_id: bigint>, deliveries bigint, active boolean"""


class Deduplicator(StreamingJob):
    """Emits a payload unless an identical one was published at most ``window_s`` earlier.

    Each duplicate extends the window, so a payload and its duplicates form a chain. Spark's
    built-in deduplication does not extend the window, and a session window would delay the payload
    until its chain ends. This job emits it in the batch it arrives in. Chains that can still grow
    are stored in the ``active`` partition of ``payload_chains``, the only partition a batch reads.
    """

    def __init__(
        self, dataset: Dataset, checkpoint: str, output: Topic, window_s: int = 600
    ):
        super().__init__(dataset, checkpoint)
        self.output = output
        self.window_s = window_s
        self.chains = LoadTable(dataset, "payload_chains", ["active"]).create(_SCHEMA)

    def _start(
        self, messages: DataFrame, *, every: str | None
    ) -> Iterator[StreamingQuery]:
        checkpoint = f"{self.checkpoint}/dedupe"
        yield start_foreach_batch(
            messages, checkpoint, self._write, every, [self.chains]
        )

    def _write(self, messages: DataFrame, load_id: str) -> None:
        active_parts = self.chains.settled_parts(active="true")
        if not self.chains.has_load(load_id):
            with cached(
                messages.withColumn("digest", payload_digest("value"))
            ) as hashed:
                self._pass_on(hashed, active_parts, load_id)

    def _pass_on(
        self, messages: DataFrame, active_parts: list[PartitionSpec], load_id: str
    ) -> None:
        publish_us = unix_micros("publish_time")
        latest_us = messages.agg(F.max(publish_us)).first()[0]
        if latest_us is None:
            return
        batch_chains = messages.groupBy(
            "digest",
            length("value").cast("long").alias("size_bytes"),
            slot("publish_time", self.window_s).alias("slot"),
        ).agg(
            F.min(publish_us).alias("first"),
            F.max(publish_us).alias("last"),
            F.min(struct("publish_time", "message_id")).alias("kept"),
            count("*").alias("deliveries"),
            lit(True).alias("is_new"),
        )
        existing_chains = self.chains.read(active_parts).withColumn(
            "is_new", lit(False)
        )
        expiry_us = col("last") + self.window_s * MICROS
        chains = merge_runs(
            batch_chains.unionByName(existing_chains, allowMissingColumns=True),
            ["digest", "size_bytes"],
            expiry_us,
            combine={"kept": F.min, "deliveries": F.sum, "is_new": bool_and},
            block_size=DAY * MICROS,
        )
        with cached(chains):
            first_seen = chains.filter("is_new").select("digest", "kept.*")
            deduped = messages.dropDuplicates(first_seen.columns).join(
                first_seen, first_seen.columns, "left_semi"
            )
            self.output.publish(deduped, load_id)
            self.chains.replace(
                active_parts,
                chains.withColumn("active", expiry_us >= latest_us),
                load_id,
            )

    def read(self) -> DataFrame:
        """Return each emitted message. ``deliveries`` counts the message and its duplicates."""
        return self.chains.read().select(
            "kept.message_id", "kept.publish_time", "size_bytes", "deliveries"
        )
