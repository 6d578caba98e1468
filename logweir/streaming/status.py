"""Streaming job that maintains a status table with one row per project."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from logweir.collection.parse import parse, filter_storable
from logweir.functions.severity import is_error
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable
from logweir.streaming.batches import start_foreach_batch
from logweir.streaming.job import StreamingJob

_SCHEMA = """
    project_id string, environment string, cost_center string, entries bigint, errors bigint,
    latest struct<timestamp: timestamp, message_id: bigint, severity: string>,
    updated_at timestamp"""


class ProjectStatus(StreamingJob):
    """Tracks each project's owner, running totals and latest entry. Input may be out of order.

    The table is the only state: each batch is aggregated by project and merged into it.
    """

    def __init__(self, dataset: Dataset, checkpoint: str, projects: DataFrame):
        super().__init__(dataset, checkpoint)
        self.owners = projects.select("project_id", "environment", "cost_center")
        self.status = LoadTable(dataset, "project_status").create(_SCHEMA)

    def _start(
        self, messages: DataFrame, *, every: str | None
    ) -> Iterator[StreamingQuery]:
        checkpoint = f"{self.checkpoint}/status"
        yield start_foreach_batch(
            messages, checkpoint, self.upsert, every, [self.status]
        )

    def upsert(self, messages: DataFrame, load_id: str) -> None:
        """Merge a batch into the table. Idempotent for a given ``load_id``."""
        changes = (
            filter_storable(parse(messages))
            .groupBy("project_id")
            .agg(
                count("*").alias("entries"),
                count_if(is_error()).alias("errors"),
                F.max(struct("timestamp", "message_id", "severity")).alias("latest"),
            )
            .join(self.owners, "project_id", "left")
            .withColumn("updated_at", current_timestamp())
        )
        merge_aggs = {
            "environment": max_by("environment", "updated_at"),
            "cost_center": max_by("cost_center", "updated_at"),
            "entries": F.sum("entries"),
            "errors": F.sum("errors"),
            "latest": F.max("latest"),
            "updated_at": F.max("updated_at"),
        }
        self.status.merge(changes, ["project_id"], merge_aggs, load_id)

    def read(self) -> DataFrame:
        return self.status.read().select(
            *self.owners.columns,
            "entries",
            "errors",
            col("latest.timestamp").alias("last_timestamp"),
            col("latest.severity").alias("last_severity"),
        )
