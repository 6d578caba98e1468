"""Sharded, date-partitioned and clustered log tables."""

from __future__ import annotations

import json
import re
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructType

from logweir.functions.records import (
    DATED_VIEW,
    SHARD_TABLE_PREFIX,
    SHARDS,
    shard_of,
    stored_between,
)
from logweir.functions.times import utc_day
from logweir.schema import MESSAGE_SCHEMA, RECORD_SCHEMA
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable, new_load_id

ENTRIES_TABLE = "log_entries"
PARTITION_COLUMNS = ("shard", "log_date")
CLUSTER_COLUMNS = ("severity", "resource_type", "project_id")

_SHARDS_PROPERTY = "logweir.shards"


class StoreNotFound(LookupError):
    """The dataset has no log store. Writers never create one implicitly."""


class SchemaMismatch(ValueError):
    """The input schema does not match the store's schema."""


class LogStore:
    """The log tables of a dataset.

    All shards share one table so that they can be written in a single pass. The ``dated_logs`` view
    exposes that table's committed loads with their ``shard`` and ``log_date``, and is the source of
    truth for which table is current. Views with only the record columns are built on top of it:
    ``stored_logs`` for all shards, and ``real_time_logs_shard_<n>``, which reads only its own
    shard's partitions. Rejected payloads are stored in ``quarantine``.
    """

    def __init__(self, dataset: Dataset):
        self.dataset = dataset
        self.spark = dataset.spark
        self.quarantine = _quarantine_table(dataset)
        if not self.spark.catalog.tableExists(dataset.qualify(DATED_VIEW)):
            raise StoreNotFound(f"No log store in {dataset.name}; create it first")
        self._entries = _get_current_entries_table(dataset)

    @classmethod
    def create(
        cls, dataset: Dataset, shards: int = SHARDS, schema: StructType = RECORD_SCHEMA
    ) -> LogStore:
        """Create an empty store, or open the existing one unchanged."""
        if not dataset.spark.catalog.tableExists(dataset.qualify(DATED_VIEW)):
            _quarantine_table(dataset).create(
                f"{MESSAGE_SCHEMA.toDDL()}, reject_reason string"
            )
            table = create_entries_table(dataset, ENTRIES_TABLE, schema, shards)
            dataset.spark.sql(
                f"CREATE VIEW {dataset.qualify(DATED_VIEW)} AS {_build_dated_logs_sql(table)}"
            )
        store = cls(dataset)
        store._define_record_views(store.shards)
        return store

    @property
    def entries(self) -> LoadTable:
        """The current entries table, resolved again if another job has resharded the store."""
        if not self.spark.catalog.tableExists(self._entries.sql_name):
            self._entries = _get_current_entries_table(self.dataset)
        return self._entries

    @property
    def shards(self) -> int:
        return _get_shard_count(self.entries)

    @property
    def schema(self) -> StructType:
        """The record schema, excluding partition columns."""
        return self.entries.read([]).drop(*PARTITION_COLUMNS, "load_id").schema

    def shard_table(self, shard: int) -> str:
        """Return the qualified name of a shard's view."""
        return self.dataset.qualify(f"{SHARD_TABLE_PREFIX}{shard}")

    def switch_to(self, table: LoadTable) -> None:
        """Point all views at ``table``'s shards and columns. The switch is atomic for readers."""
        shards = _get_shard_count(table)
        self._define_record_views(shards)
        self.spark.sql(
            f"ALTER VIEW {self.dataset.qualify(DATED_VIEW)} AS {_build_dated_logs_sql(table)}"
        )
        self._entries = table
        for (name,) in self.dataset.table_names().collect():
            suffix = name.removeprefix(SHARD_TABLE_PREFIX)
            if suffix != name and suffix.isdigit() and int(suffix) > shards:
                self.spark.sql(f"DROP VIEW {self.dataset.qualify(name)}")

    def widen_views(self) -> None:
        """Redefine the views to include columns that have been added to the table."""
        self.switch_to(self.entries)
        self._define_record_views(self.shards, "ALTER VIEW")

    def _define_record_views(
        self, shards: int, ddl_command: str = "CREATE VIEW IF NOT EXISTS"
    ) -> None:
        records_sql = (
            f"SELECT * EXCEPT (shard, log_date) FROM {self.dataset.qualify(DATED_VIEW)}"
        )
        shard_views = {
            self.shard_table(n): f"{records_sql} WHERE shard = {n}"
            for n in range(1, shards + 1)
        }
        for view, query in (
            shard_views | {self.dataset.qualify("stored_logs"): records_sql}
        ).items():
            self.spark.sql(f"{ddl_command} {view} AS {query}")

    def append(self, records_df: DataFrame, load_id: str | None = None) -> None:
        """Append records, sharded by project and partitioned by the UTC date of their timestamp.

        A schema mismatch or a single null timestamp fails the entire append.
        Appending again with the same ``load_id`` is a no-op.
        """
        actual = _column_set(records_df.schema)
        expected = _column_set(self.schema)
        if actual != expected:
            raise SchemaMismatch(
                f"Not in the tables: {sorted(actual - expected)}; "
                f"not in the rows: {sorted(expected - actual)}"
            )
        log_date = coalesce(utc_day(), raise_error("A log record needs a timestamp"))
        entries_df = records_df.withColumns(
            {"shard": shard_of(shards=self.shards), "log_date": log_date}
        )
        self.entries.append(entries_df, load_id or new_load_id("append"))

    def read(self) -> DataFrame:
        """Read all records, including their ``shard`` and ``log_date``."""
        return self.entries.read().drop("load_id")

    def scan(
        self,
        project_id: str | None = None,
        severity: str | None = None,
        resource_type: str | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return records that exactly match the given values, with a timestamp in ``[start, end)``.

        The project prunes shards and the time range prunes date partitions. Files are sorted by
        the three clustering columns, so Parquet statistics allow data skipping within them.
        """
        df = self.read()
        for column, value in zip(
            CLUSTER_COLUMNS, (severity, resource_type, project_id)
        ):
            if value is not None:
                df = df.filter(col(column) == value)
        if project_id is not None:
            df = df.filter(col("shard") == shard_of(lit(project_id), self.shards))
        return df.filter(stored_between(start, end)).drop(*PARTITION_COLUMNS)

    def shard_counts(self) -> DataFrame:
        """Count the rows in each shard by querying its user-facing view."""
        count_dfs = (
            self.spark.sql(
                f"SELECT {shard} AS shard, '{SHARD_TABLE_PREFIX}{shard}' AS table_name, "
                f"COUNT(*) AS entries FROM {self.shard_table(shard)}"
            )
            for shard in range(1, self.shards + 1)
        )
        return reduce(DataFrame.unionByName, count_dfs)


def entries_table(dataset: Dataset, name: str) -> LoadTable:
    """Return a table handle with the store's layout. The table need not exist."""
    return LoadTable(dataset, name, PARTITION_COLUMNS, (*CLUSTER_COLUMNS, "timestamp"))


def create_entries_table(
    dataset: Dataset, name: str, schema: StructType, shards: int
) -> LoadTable:
    """Create an entries table with ``shards`` shards, without pointing the store's views at it."""
    if shards < 1:
        raise ValueError("A store needs at least one shard")
    table = entries_table(dataset, name).create(
        f"{schema.toDDL()}, shard int, log_date date"
    )
    shards_property = f"'{_SHARDS_PROPERTY}' = '{shards}'"
    dataset.spark.sql(
        f"ALTER TABLE {table.sql_name} SET TBLPROPERTIES ({shards_property})"
    )
    return table


def _get_current_entries_table(dataset: Dataset) -> LoadTable:
    describe_df = dataset.spark.sql(
        f"DESCRIBE EXTENDED {dataset.qualify(DATED_VIEW)} AS JSON"
    )
    view_sql = json.loads(describe_df.first()[0])["view_text"]
    return entries_table(
        dataset, re.search(rf"\.`({ENTRIES_TABLE}\w*)` WHERE", view_sql)[1]
    )


def _quarantine_table(dataset: Dataset) -> LoadTable:
    return LoadTable(dataset, "quarantine", ("reject_reason",))


def _get_shard_count(table: LoadTable) -> int:
    properties = table.spark.sql(f"SHOW TBLPROPERTIES {table.sql_name}").collect()
    return int(dict(properties)[_SHARDS_PROPERTY])


def _build_dated_logs_sql(table: LoadTable) -> str:
    return f"SELECT * EXCEPT (load_id) FROM {table.sql_name} WHERE {table.is_visible}"


def _column_set(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}
