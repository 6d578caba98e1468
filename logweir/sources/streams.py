"""Message sources for streaming jobs: a topic directory or any Spark streaming source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logweir.schema import MESSAGE_SCHEMA
from logweir.sources.tables import MAX_BATCH_BYTES
from logweir.sources.topic import Topic


@dataclass(frozen=True)
class MessageSource:
    """A ``topic`` directory, or a ``source_format`` such as 'kafka' with KEY=VALUE options.

    ``source_columns`` are NAME=EXPRESSION pairs that map source columns to ``message_id``,
    ``publish_time`` and ``value``. File formats read from ``topic`` in bounded micro-batches and
    require a ``source_schema`` such as 'time timestamp, log string'.
    """

    topic: str | None = None
    source_format: str | None = None
    source_options: Sequence[str] = ()
    source_columns: Sequence[str] = ()
    source_schema: str | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the source as a stream. A missing message ID or publish time defaults to null."""
        if self.source_format is None:
            if self.topic is None:
                raise ValueError("Name a topic or a source format")
            return Topic(spark, self.topic).stream()
        options = {
            key.lower(): value
            for key, value in _parse_key_value_pairs(self.source_options).items()
        }
        if self.topic and "maxfilespertrigger" not in options:
            options.setdefault("maxbytespertrigger", MAX_BATCH_BYTES)
        reader = spark.readStream.format(self.source_format).options(**options)
        columns = {
            name: F.expr(expr)
            for name, expr in _parse_key_value_pairs(self.source_columns).items()
        }
        df = reader.load(self.topic, schema=self.source_schema).withColumns(columns)
        return df.withColumn("value", col("value").cast("binary")).to(MESSAGE_SCHEMA)


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)
