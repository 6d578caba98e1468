"""Setup and output helpers shared by the plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from logweir.scratch import create_scratch_dir
from logweir.sources.tables import read_table
from logweir.store.dataset import Dataset
from logweir.store.log_store import LogStore


def build_scratch_store(spark: SparkSession, folder: str) -> LogStore:
    """Create a store in a scratch dataset and load ``stored_logs`` into it."""
    store = LogStore.create(Dataset.scratch(spark))
    store.append(read_table(spark, folder, "stored_logs"), "history")
    return store


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return the path for a plan's side output: ``output`` (a new directory) or a scratch path."""
    return output or f"{create_scratch_dir(spark, 'output')}/output"


def count_rows(df: DataFrame, keys: Sequence[str], count_column: str) -> DataFrame:
    """Count rows per key into a column named ``count_column``."""
    return df.groupBy(*keys).agg(count("*").alias(count_column))
