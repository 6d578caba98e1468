"""Lifecycle and timeliness checks shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweir.collection.parse import parse, filter_storable
from logweir.folders import Folder
from logweir.functions.times import MICROS, micros_between
from logweir.store.dataset import Dataset

# A row is timely if its event time is within this many seconds of its arrival time.
MAX_TIME_SKEW_S = 600

# One timely row can be ahead by the maximum skew and the next equally far behind. This delay
# ensures that no timely row is dropped as late, so results do not depend on batch boundaries.
WATERMARK_DELAY = f"{2 * MAX_TIME_SKEW_S + 1} seconds"


def is_timely(
    event_time_col: str = "timestamp", arrival_time_col: str = "publish_time"
) -> Column:
    """Check that event time is close enough to arrival time to safely advance a watermark."""
    return (
        F.abs(micros_between(event_time_col, arrival_time_col))
        <= MAX_TIME_SKEW_S * MICROS
    )


def parse_timely_entries(messages: DataFrame) -> DataFrame:
    """Parse messages and return the entries that are storable and timely."""
    return filter_storable(parse(messages)).filter(is_timely())


class StreamingJob(ABC):
    """Base class for jobs that maintain a result table with one or more streaming queries.

    Unless a job documents otherwise, its input must be ordered by arrival time across batches.
    """

    def __init__(self, dataset: Dataset, checkpoint: str):
        self.spark = dataset.spark
        self.checkpoint = checkpoint

    @property
    def slice_rows(self) -> int | None:
        """Number of recorded rows to replay at a time to bound state size, or None for no limit."""
        return None

    def run(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job's queries and return them.

        ``every`` is the trigger interval. If it is None, block until available input is processed.
        """
        queries = []
        for query in self._start(*streams, every=every):
            queries.append(query)
            if every is None:
                query.awaitTermination()
        return queries

    def finish(self) -> None:
        """Flush rows still waiting on the watermark to the result, once the input has ended."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    @abstractmethod
    def _start(
        self, *streams: DataFrame, every: str | None
    ) -> Iterator[StreamingQuery]:
        """Start and yield the job's queries in dependency order."""

    def _open_groups(self, query_name: str) -> DataFrame | None:
        """Read each group's ``key`` and ``value`` from a stopped query's state store, if any."""
        checkpoint = Folder(self.spark, self.checkpoint) / query_name
        if not (checkpoint / "state").exists():
            return None
        return self.spark.read.format("statestore").load(checkpoint.path)
