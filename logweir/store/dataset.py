"""Datasets, each backed by a database in the session catalog."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logweir.scratch import create_scratch_dir
from logweir.session import configure
from logweir.sources.tables import SCHEMAS

_scratch_datasets: list[Dataset] = []


def quote_identifier(name: str) -> str:
    """Quote and escape a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote and escape a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Dataset:
    """A named group of managed tables. Their files are only ever deleted through the catalog."""

    spark: SparkSession
    name: str

    @classmethod
    def of_project(cls, spark: SparkSession, project: str | None, name: str) -> Dataset:
        """Return a project's dataset ``name``, backed by the database ``<project>_<name>``."""
        return cls(spark, f"{project}_{name}".replace("-", "_") if project else name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Dataset:
        """Create an empty dataset whose files last for the lifetime of the application."""
        dataset = cls(spark, f"logweir_{uuid.uuid4().hex}").create(
            create_scratch_dir(spark, "dataset")
        )
        _scratch_datasets.append(dataset)
        return dataset

    def create(self, location: str | None = None) -> Dataset:
        """Create the database if it does not exist, by default in the warehouse directory."""
        location_clause = f"LOCATION {quote_literal(location)}" if location else ""
        configure(self.spark).sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} {location_clause}"
        )
        return self

    def qualify(self, table: str) -> str:
        """Return the quoted, database-qualified name of ``table``."""
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"

    def table_names(self) -> DataFrame:
        """Return the ``table_name`` of each table and view currently in the dataset."""
        tables_df = self.spark.sql(f"SHOW TABLES IN {quote_identifier(self.name)}")
        return tables_df.filter(~col("isTemporary")).select(
            col("tableName").alias("table_name")
        )

    def catalogue(self) -> DataFrame:
        """Return ``table_name``, ``created_at`` and ``is_partitioned`` for each non-view table."""
        rows = []
        for (name,) in self.table_names().collect():
            describe_df = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualify(name)} AS JSON"
            )
            metadata = json.loads(describe_df.first()[0])
            if metadata["type"] != "VIEW":
                created_at = datetime.fromisoformat(metadata["created_time"])
                rows.append((name, created_at, bool(metadata.get("partition_columns"))))
        return self.spark.createDataFrame(rows, SCHEMAS["dataset_tables"])


@contextmanager
def dropping_scratch_datasets() -> Iterator[None]:
    """Drop the block's scratch datasets on exit so they do not leak into a persistent catalog."""
    initial_count = len(_scratch_datasets)
    try:
        yield
    finally:
        while len(_scratch_datasets) > initial_count:
            dataset = _scratch_datasets.pop()
            dataset.spark.sql(
                f"DROP DATABASE IF EXISTS {quote_identifier(dataset.name)} CASCADE"
            )
