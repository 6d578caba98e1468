"""A file-based topic with multiple producers and streaming consumers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, xxhash64
from pyspark.sql.types import StructType

from logweir.folders import Folder, validate_folder_name
from logweir.schema import MESSAGE_SCHEMA
from logweir.sources.tables import MAX_BATCH_BYTES, stream_parquet

# Published messages also carry their source project and their original ID in that project.
PUBLISHED_SCHEMA = (
    StructType(list(MESSAGE_SCHEMA))
    .add("source_project", "string")
    .add("origin_id", "long")
)

# Messages are expensive to parse, so use small row groups to split each file across tasks.
WRITE_OPTIONS = {"parquet.block.size": str(8 * 2**20)}


def to_messages(
    df: DataFrame, project_col: str, id_col: str, payload: Column
) -> DataFrame:
    """Convert a producer's rows to messages.

    Producers assign IDs independently, so the message ID is a hash of the ID column name, the
    project and the source ID. A republished row gets the same message ID.
    """
    return df.select(
        xxhash64(lit(id_col), project_col, id_col).alias("message_id"),
        current_timestamp().alias("publish_time"),
        payload.cast("binary").alias("value"),
        col(project_col).alias("source_project"),
        col(id_col).alias("origin_id"),
    )


class Topic:
    """A topic stored as Parquet files under ``<path>/published``, with one subfolder per load.

    Each load is written to a staging folder and then renamed into place. This isolates producers
    from each other, hides partially written files from readers, and makes publishing idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str = PUBLISHED_SCHEMA,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.folder = Folder(spark, path)
        self._published = self.folder / "published"
        self._published.make()

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` has been published."""
        return (self._published / validate_folder_name(load_id)).exists()

    def publish(self, df: DataFrame, load_id: str) -> None:
        """Publish ``df``, unless ``load_id`` has already been published."""
        if not self.has_load(load_id):
            staging_dir = self.folder / "staged" / uuid.uuid4().hex
            df.to(self.schema).write.options(**WRITE_OPTIONS).parquet(staging_dir.path)
            self.release(staging_dir, load_id)

    def release(self, staging_dir: Folder, load_id: str) -> None:
        """Publish a staging folder of fully written Parquet files."""
        staging_dir.move_to(self._published / validate_folder_name(load_id))

    def read(self) -> DataFrame:
        """Read all published loads as a batch DataFrame."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(self._published.path)

    def stream(self, batch_bytes: int | None = MAX_BATCH_BYTES) -> DataFrame:
        """Stream the topic, reading a backlog oldest first in micro-batches of ``batch_bytes``."""
        return stream_parquet(
            self.spark, self._published.path, self.schema, batch_bytes
        )
