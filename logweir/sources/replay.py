"""Replay historical tables to a streaming job in arrival order.

Watermarks advance only between micro-batches, so reading the full history in one batch would hold
all of it in state at once. Replaying in time slices bounds the state to one slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from logweir.folders import Folder
from logweir.scratch import create_scratch_dir
from logweir.sources.tables import MAX_BATCH_BYTES, read_table, table_path
from logweir.sources.topic import WRITE_OPTIONS, Topic

ARRIVAL_COLUMNS = {
    "topic_messages": "publish_time",
    "source_entries": "received_at",
    "metric_points": "received_at",
}


def replay(
    spark: SparkSession,
    folder: str,
    *table_names: str,
    min_slices: int = 2,
    slice_rows: int | None = None,
) -> Iterator[list[DataFrame]]:
    """Publish time slices in order, yielding one stream per table after each slice.

    All tables share the same time boundaries, chosen to split the first table evenly into slices
    of at most roughly ``slice_rows`` rows. Every row is published exactly once, unchanged.
    """
    total_bytes = sum(
        Folder(spark, table_path(folder, name)).size_bytes() for name in table_names
    )
    num_slices = max(min_slices, math.ceil(total_bytes / MAX_BATCH_BYTES))
    tables = [
        read_table(spark, folder, name).withColumn(
            "second", unix_seconds(ARRIVAL_COLUMNS[name])
        )
        for name in table_names
    ]
    if slice_rows:
        num_slices = max(num_slices, math.ceil(tables[0].count() / slice_rows))
    quantiles = [index / num_slices for index in range(1, num_slices)]
    boundaries = sorted(
        set(tables[0].approxQuantile("second", quantiles, 0.1 / num_slices))
    ) or [0]
    topics = [_stage_slices(table, boundaries) for table in tables]
    streams = [topic.stream(batch_bytes=None) for topic in topics]
    for index in range(len(boundaries) + 1):
        for topic in topics:
            slice_dir = topic.folder / "staged" / f"slice={index}"
            if slice_dir.exists():
                topic.release(slice_dir, f"slice-{index}")
        yield streams


def _stage_slices(df: DataFrame, boundaries: list[float]) -> Topic:
    """Write ``df`` to a new topic's staging directory in one pass, partitioned by time slice."""
    spark = df.sparkSession
    topic = Topic(spark, create_scratch_dir(spark, "replay"), df.drop("second").schema)
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="second", outputCol="slice"
    )
    sliced = (
        bucketizer.transform(df)
        .withColumn("slice", col("slice").cast("int"))
        .drop("second")
    )
    staging_dir = topic.folder / "staged"
    sliced.write.options(**WRITE_OPTIONS).partitionBy("slice").parquet(staging_dir.path)
    return topic
