"""Streaming sessionization of each trace's entries, split by an inactivity gap."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, session_window
from pyspark.sql.streaming import StreamingQuery

from logweir.analysis.traces import filter_traced_logs
from logweir.functions.severity import is_error
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable, new_load_id
from logweir.streaming.batches import start_foreach_batch
from logweir.streaming.job import WATERMARK_DELAY, StreamingJob, parse_timely_entries

# Spark names a session's state store fields after their aggregate functions.
_STATE_COLUMNS = {
    "min": "started_at",
    "max": "ended_at",
    "count": "entries",
    "sum": "errors",
}


class TraceSessions(StreamingJob):
    """Writes a session to ``trace_sessions`` once no timely entry can extend it."""

    def __init__(self, dataset: Dataset, checkpoint: str, gap_s: int = 300):
        super().__init__(dataset, checkpoint)
        self.gap_s = gap_s
        self.sessions = LoadTable(dataset, "trace_sessions", ["finished"]).create(
            "trace_id string, started_at timestamp, ended_at timestamp, entries bigint, "
            "errors bigint, finished boolean"
        )

    def _start(
        self, messages: DataFrame, *, every: str | None
    ) -> Iterator[StreamingQuery]:
        self._drop_unfinished()
        closed_sessions = (
            filter_traced_logs(parse_timely_entries(messages))
            .select("trace_id", "timestamp", is_error().cast("int").alias("error"))
            .withWatermark("timestamp", WATERMARK_DELAY)
            .groupBy("trace_id", session_window("timestamp", f"{self.gap_s} seconds"))
            .agg(
                F.min("timestamp").alias("started_at"),
                F.max("timestamp").alias("ended_at"),
                count("*").alias("entries"),
                F.sum("error").alias("errors"),
            )
            .withColumn("finished", lit(True))
        )
        table = self.sessions
        yield start_foreach_batch(
            closed_sessions, f"{self.checkpoint}/sessions", table.append, every, [table]
        )

    def finish(self) -> None:
        """Append the sessions that are still open. These rows are deleted if the job resumes."""
        self._drop_unfinished()
        if (state := self._open_groups("sessions")) is not None:
            session_state = state.select(
                "key.trace_id", *(f"value.{name}" for name in _STATE_COLUMNS)
            )
            open_sessions = session_state.withColumnsRenamed(_STATE_COLUMNS).withColumn(
                "finished", lit(False)
            )
            self.sessions.append(open_sessions, new_load_id("unfinished"))

    def read(self) -> DataFrame:
        return self.sessions.read().drop("finished", "load_id")

    def _drop_unfinished(self) -> None:
        self.sessions.drop(self.sessions.parts(finished="false"))
