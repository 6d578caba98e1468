"""Write a stream's micro-batches idempotently, each under its own load ID."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logweir.session import streaming_settings
from logweir.sources.topic import Topic
from logweir.store.load_table import LoadTable


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
    sinks: Sequence[LoadTable | Topic],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch to ``sinks`` via ``write_batch(batch, load_id)``.

    Spark replays the last batch after a restart. The replay has the same ``load_id``, which tables
    and topics use to store it exactly once. The load ID includes the query ID, so loads from a new
    checkpoint never collide with those from an old one.

    ``trigger_interval`` is a processing-time interval such as '60 seconds'. If it is None, the
    query processes all available input and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_id = f"{query_id}-{batch_id}"
        if any(sink.has_load(load_id) for sink in sinks):
            # The sinks will skip this batch, but Spark commits its state only if it is computed.
            batch.write.format("noop").mode("append").save()
        write_batch(batch, load_id)
        for sink in sinks:
            if batch_id and isinstance(sink, LoadTable):
                sink.forget(f"{query_id}-{batch_id - 1}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with streaming_settings(stream.sparkSession):
        return writer.option("checkpointLocation", checkpoint).start()
