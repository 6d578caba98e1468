"""Partitioned tables with idempotent, crash-safe writes.

Plain Parquet has no transactions, so every write is a named *load* with its own partitions, and a
metadata table ``<name>_loads`` holds a state marker for each load. A load becomes visible only once
it is committed, which atomically hides the partitions it replaces. All of this uses standard
``INSERT OVERWRITE`` and ``ALTER TABLE`` statements.

A date-partitioned table also maintains a day index in ``<name>_days``, so that jobs can list
partitions from the catalog one day at a time.

Any number of jobs may append concurrently, alongside at most one job that replaces rows.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, lit, row_number, spark_partition_id
from pyspark.sql.types import StructType

from logweir.folders import validate_folder_name
from logweir.store.dataset import Dataset, quote_identifier, quote_literal

# Identifies a partition by the string value of each partition column, including ``load_id``.
PartitionSpec = dict[str, str]

# State transitions: APPENDING -> DONE for appends, WRITING -> WRITTEN -> DONE for replacements.
APPENDING = "appending"
WRITING = "writing"
WRITTEN = "written"
DONE = "done"

# Multi-day jobs start a new batch once they have listed this many partitions.
PARTITION_BATCH_SIZE = 2_000


class RowCountMismatch(RuntimeError):
    """A rewrite failed row count validation and was rolled back."""


def new_load_id(prefix: str) -> str:
    """Generate a unique ID for a load that will not be retried."""
    return f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class LoadTable:
    """A managed table, partitioned by ``partitioned_by`` and ``load_id``, with sorted files.

    The view ``<name>_current`` exposes its visible rows to SQL.
    """

    dataset: Dataset
    name: str
    partitioned_by: Sequence[str] = ()
    sorted_by: Sequence[str] = ()

    @classmethod
    def open(cls, dataset: Dataset, name: str) -> LoadTable:
        """Open an existing table, reading its partition columns from the catalog."""
        columns = dataset.spark.catalog.listColumns(dataset.qualify(name))
        *partitioned_by, _load_id = (
            column.name for column in columns if column.isPartition
        )
        return cls(dataset, name, partitioned_by)

    @property
    def spark(self) -> SparkSession:
        return self.dataset.spark

    @property
    def sql_name(self) -> str:
        return self.dataset.qualify(self.name)

    @property
    def day_column(self) -> str | None:
        """The partition column whose name ends in ``_date``, if there is one."""
        return next(
            (name for name in self.partitioned_by if name.endswith("_date")), None
        )

    @property
    def is_visible(self) -> str:
        """The SQL predicate for visible rows, which Spark evaluates once per partition."""
        replaced_expr = "from_json(replaces, 'array<map<string, string>>')"
        hidden_expr = (
            f"if(state = '{WRITTEN}', "
            f"transform({replaced_expr}, part -> array_join(map_values(part), '/')), array(load_id))"
        )
        return (
            f"NOT arrays_overlap(array(load_id, {_partition_path_expr([*self.partitioned_by, 'load_id'])}), "
            f"(SELECT flatten(collect_list({hidden_expr})) FROM {self._loads} WHERE state <> '{DONE}'))"
        )

    @property
    def _loads(self) -> str:
        return self.dataset.qualify(f"{self.name}_loads")

    @property
    def _days(self) -> str:
        return self.dataset.qualify(f"{self.name}_days")

    @property
    def _view(self) -> str:
        return self.dataset.qualify(f"{self.name}_current")

    def create(
        self, schema: StructType | str, using: str = "parquet", **options: str
    ) -> LoadTable:
        """Create the table if it is missing. ``schema`` includes the ``partitioned_by`` columns."""
        if self.spark.catalog.tableExists(self._view):
            return self
        columns_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        options = {**options, "partitionOverwriteMode": "dynamic"}
        # ignoreMissingFiles is safe: a marker missed due to a rename belongs to a committed load.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._loads} (replaces string, state string, "
            "load_id string) USING text PARTITIONED BY (state, load_id) "
            "OPTIONS (partitionOverwriteMode = 'dynamic', ignoreMissingFiles = true)"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({columns_ddl}, load_id string) "
            f"USING {using} OPTIONS ({_format_assignments(options)}) "
            f"PARTITIONED BY ({', '.join([*self.partitioned_by, 'load_id'])})"
        )
        if self.day_column:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._days} (unused string, day string) "
                "USING text PARTITIONED BY (day)"
            )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._view} WITH SCHEMA EVOLUTION "
            f"AS SELECT * FROM {self.sql_name} WHERE {self.is_visible}"
        )
        return self

    def destroy(self) -> None:
        """Drop the table, its view and its metadata tables."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self._view}")
        for table in (self._loads, self._days, self.sql_name):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def read(self, partitions: Sequence[PartitionSpec] | None = None) -> DataFrame:
        """Read the visible rows, or all rows in ``partitions``, including the partition columns."""
        self.spark.catalog.refreshTable(self.sql_name)
        df = self.spark.table(self.sql_name)
        return df.filter(
            self.is_visible
            if partitions is None
            else _build_partition_predicate(partitions, dict(df.dtypes))
        )

    def days(self, since: date | None = None, before: date | None = None) -> list[str]:
        """List the days that have partitions, oldest first, optionally in ``[since, before)``."""
        # Dates after the year 9999 are formatted with a leading '+', which would sort first.
        days = {
            partition["day"].replace("+", "~"): partition["day"]
            for partition in self._list(self._days, {})
        }
        lower_bound = str(since or "")
        upper_bound = str(before or "~~")
        return [
            day
            for sort_key, day in sorted(days.items())
            if lower_bound <= sort_key < upper_bound
        ]

    def parts(self, **filters: str) -> list[PartitionSpec]:
        """List the partitions that match the given partition column values."""
        return self._list(self.sql_name, filters)

    def settled_parts(self, **filters: str) -> list[PartitionSpec]:
        """Recover from any interrupted replacement, then list the matching committed partitions."""
        self._recover()
        return self._finished(self.parts(**filters))

    def settled_steps(self, days: Iterable[str]) -> Iterator[list[PartitionSpec]]:
        """Run recovery, then yield the committed partitions of ``days`` in whole-day batches."""
        self._recover()
        batch = []
        for day in days:
            batch += self.parts(**{self.day_column: day})
            if len(batch) >= PARTITION_BATCH_SIZE:
                yield self._finished(batch)
                batch = []
        if batch:
            yield self._finished(batch)

    def parts_matching(
        self, partitions: Sequence[PartitionSpec], filter_df: DataFrame
    ) -> list[PartitionSpec]:
        """Return the ``partitions`` that match a row of partition values in ``filter_df``."""
        return _filter_partitions(
            partitions, filter_df.columns, _distinct_partition_values(filter_df)
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` has been committed."""
        markers = self._list(self._loads, {"load_id": validate_folder_name(load_id)})
        return any(marker["state"] in (WRITTEN, DONE) for marker in markers)

    def unfinished_appends(self) -> list[str]:
        """Return the load IDs of appends that are in progress or were interrupted."""
        return self._loads_in(APPENDING)

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append ``rows`` idempotently: a retried or resumed load is stored only once."""
        if self.has_load(load_id):
            return
        self._begin(load_id, APPENDING)
        self._insert(self._balanced(rows), load_id)
        self._advance(load_id, APPENDING, DONE)

    def replace(
        self,
        partitions: Sequence[PartitionSpec],
        rows: DataFrame,
        load_id: str,
        balance: bool = True,
        same_count: bool = False,
    ) -> None:
        """Replace ``partitions``, which must be committed and listed after recovery, with ``rows``.

        The old partitions are dropped only after the new ones are written and, with ``same_count``,
        the row counts match. Without ``balance``, the input partitioning determines the file count.
        """
        if self.has_load(load_id):
            return
        self._begin(load_id, WRITING, partitions)
        self._insert(self._balanced(rows) if balance else rows, load_id)
        if same_count:
            old_count = self.read(partitions).count()
            new_count = self.read(self.parts(load_id=load_id)).count()
            if old_count != new_count:
                self._undo(load_id, WRITING)
                raise RowCountMismatch(
                    f"{self.name}: read {old_count} rows but wrote {new_count}"
                )
        self._advance(load_id, WRITING, WRITTEN)
        self._finish(load_id, partitions)

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        aggregations: Mapping[str, Column],
        load_id: str,
    ) -> None:
        """Upsert ``rows`` by aggregating them with the existing rows of the affected partitions.

        ``rows`` should be pre-aggregated to a few rows per key. Each value in ``aggregations`` must
        be a single aggregate function.
        """
        self._recover()
        if self.has_load(load_id):
            return
        with cached(rows):
            partition_values = _distinct_partition_values(
                rows.select(*self.partitioned_by)
            )
            if not partition_values:
                return
            partitions = _filter_partitions(
                self._parts_around(partition_values),
                self.partitioned_by,
                partition_values,
            )
            combined_df = rows.unionByName(self.read(partitions).drop("load_id"))
            if len(partition_values) > 1 and not _is_aqe_enabled(rows):
                merged_df = _aggregate_range_partitioned(
                    combined_df, [*self.partitioned_by, *keys], aggregations
                )
            else:
                merged_df = combined_df.groupBy(*self.partitioned_by, *keys).agg(
                    *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
                )
            self.replace(partitions, merged_df, load_id)

    def consolidate(self, before: date | None = None, **columns: Column) -> None:
        """Compact partitions that span multiple loads into a single load, recomputing ``columns``.

        For date-partitioned tables, ``before`` is an exclusive upper bound on the days to compact.
        """
        if self.day_column:
            batches = self.settled_steps(self.days(before=before))
        else:
            batches = [self.settled_parts()]
        for partitions in batches:
            load_counts = Counter(
                _get_partition_values(partition, self.partitioned_by)
                for partition in partitions
            )
            if partitions := [
                partition
                for partition in partitions
                if load_counts[_get_partition_values(partition, self.partitioned_by)]
                > 1
            ]:
                df = self.read(partitions).withColumns(columns)
                self.replace(
                    partitions, df, new_load_id("consolidated"), same_count=True
                )

    def drop(self, partitions: Sequence[PartitionSpec]) -> None:
        """Drop ``partitions`` and their files through the catalog."""
        self._drop_partitions(self.sql_name, partitions)

    def drop_day(self, day: str) -> int:
        """Drop all partitions for ``day`` and return the number dropped."""
        self.drop(partitions := self.parts(**{self.day_column: day}))
        self._drop_partitions(self._days, [{"day": day}])
        # Re-index the day if a concurrent append has added new partitions for it.
        self._note_days(self.parts(**{self.day_column: day}))
        return len(partitions)

    def abandon(self, load_id: str) -> None:
        """Roll back an append whose job failed and will not be retried."""
        if load_id not in self.unfinished_appends():
            raise ValueError(f"{self.name} has no unfinished append {load_id!r}")
        self._undo(load_id, APPENDING)

    def adopt_loads(self, source_table: LoadTable) -> None:
        """Copy the markers of completed loads from ``source_table``, which this table replaces."""
        if load_ids := source_table._loads_in(DONE):
            markers = (
                _format_assignments({"state": DONE, "load_id": load_id})
                for load_id in load_ids
            )
            specs = " ".join(f"PARTITION ({marker})" for marker in markers)
            self.spark.sql(f"ALTER TABLE {self._loads} ADD IF NOT EXISTS {specs}")

    def forget(self, load_id: str) -> None:
        """Drop the marker of a completed load that can no longer be retried, keeping its rows."""
        self._drop_partitions(self._loads, [{"state": DONE, "load_id": load_id}])

    def _parts_around(
        self, partition_values: set[tuple[str, ...]]
    ) -> list[PartitionSpec]:
        if self.day_column is None:
            return self.settled_parts()
        days = {
            values[self.partitioned_by.index(self.day_column)]
            for values in partition_values
        }
        return [
            partition
            for batch in self.settled_steps(days & set(self.days()))
            for partition in batch
        ]

    def _finished(self, partitions: list[PartitionSpec]) -> list[PartitionSpec]:
        uncommitted_ids = set(self.unfinished_appends())
        return [
            partition
            for partition in partitions
            if partition["load_id"] not in uncommitted_ids
        ]

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to co-locate each table partition and split the large ones.

        Sorted tables are range-partitioned to enable file skipping, with the input partition ID as
        a tiebreaker. Other tables are rebalanced by adaptive query execution (AQE). Stateful
        streams run without AQE, so their rows keep their existing partitioning by key.
        """
        if self.sorted_by:
            range_columns = [*self.partitioned_by, *self.sorted_by, "_origin"]
            return rows.withColumn("_origin", spark_partition_id()).repartitionByRange(
                *range_columns
            )
        return (
            rows.hint("rebalance", *self.partitioned_by)
            if _is_aqe_enabled(rows)
            else rows
        )

    def _begin(
        self,
        load_id: str,
        state: str,
        replaced_partitions: Sequence[PartitionSpec] = (),
    ) -> None:
        marker_columns = map(
            lit, (json.dumps(list(replaced_partitions)), state, load_id)
        )
        self.spark.range(0, 1, 1, 1).select(*marker_columns).write.insertInto(
            self._loads, overwrite=True
        )

    def _insert(self, rows: DataFrame, load_id: str) -> None:
        (
            rows.withColumn("load_id", lit(load_id))
            .select(*self.spark.table(self.sql_name).columns)
            .sortWithinPartitions(*self.partitioned_by, "load_id", *self.sorted_by)
            .write.insertInto(self.sql_name, overwrite=True)
        )
        if self.day_column:
            self._note_days(self.parts(load_id=load_id))

    def _note_days(self, partitions: Sequence[PartitionSpec]) -> None:
        if days := {partition[self.day_column] for partition in partitions}:
            specs = " ".join(f"PARTITION (day = {quote_literal(day)})" for day in days)
            self.spark.sql(f"ALTER TABLE {self._days} ADD IF NOT EXISTS {specs}")

    def _recover(self) -> None:
        for load_id in self._loads_in(WRITING):
            self._undo(load_id, WRITING)
        for load_id in self._loads_in(WRITTEN):
            self.spark.catalog.refreshTable(self._loads)
            marker = (
                self.spark.table(self._loads).filter(col("load_id") == load_id).first()
            )
            self._finish(load_id, json.loads(marker["replaces"]))

    def _undo(self, load_id: str, state: str) -> None:
        self.drop(self.parts(load_id=load_id))
        self._drop_partitions(self._loads, [{"state": state, "load_id": load_id}])

    def _finish(
        self, load_id: str, replaced_partitions: Sequence[PartitionSpec]
    ) -> None:
        self.drop(replaced_partitions)
        self._advance(load_id, WRITTEN, DONE)

    def _loads_in(self, state: str) -> list[str]:
        return [
            marker["load_id"] for marker in self._list(self._loads, {"state": state})
        ]

    def _advance(self, load_id: str, old: str, new: str) -> None:
        old, new = (
            _format_assignments({"state": state, "load_id": load_id})
            for state in (old, new)
        )
        self.spark.sql(
            f"ALTER TABLE {self._loads} PARTITION ({old}) RENAME TO PARTITION ({new})"
        )

    def _list(self, table: str, filters: Mapping[str, str]) -> list[PartitionSpec]:
        partition_clause = (
            f"PARTITION ({_format_assignments(filters)})" if filters else ""
        )
        paths = self.spark.sql(f"SHOW PARTITIONS {table} {partition_clause}").collect()
        parsed_paths = (
            [segment.split("=", 1) for segment in path.split("/")] for (path,) in paths
        )
        return [
            {column: unquote(value) for column, value in pairs}
            for pairs in parsed_paths
        ]

    def _drop_partitions(self, table: str, partitions: Sequence[PartitionSpec]) -> None:
        if partitions:
            specs = ", ".join(
                f"PARTITION ({_format_assignments(partition)})"
                for partition in partitions
            )
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def _is_aqe_enabled(rows: DataFrame) -> bool:
    return rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"


def _aggregate_range_partitioned(
    rows: DataFrame, keys: Sequence[str], aggregations: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by ``keys``, leaving the result range-partitioned on them.

    With hash partitioning, every task would write a file to every table partition. Range
    partitioning keeps small partitions together and splits large ones. After that shuffle, a window
    needs only one sort, whereas ``groupBy`` would hold both its partial and final aggregation hash
    tables in the write task.
    """
    key_window = Window.partitionBy(*keys).orderBy(keys[-1])
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_columns = (
        agg_expr.over(unbounded_window).alias(name)
        for name, agg_expr in aggregations.items()
    )
    return (
        rows.repartitionByRange(*keys)
        .select(*keys, *agg_columns, row_number().over(key_window).alias("_version"))
        .filter(col("_version") == 1)
        .drop("_version")
    )


def _format_assignments(values: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_identifier(name)} = {quote_literal(value)}"
        for name, value in values.items()
    )


def _distinct_partition_values(partition_values_df: DataFrame) -> set[tuple[str, ...]]:
    """Collect the distinct partition values as string tuples, at most one per partition."""
    string_values = array(
        *(col(name).cast("string") for name in partition_values_df.columns)
    )
    return {
        tuple(row[0])
        for row in partition_values_df.select(string_values).distinct().collect()
    }


def _get_partition_values(
    partition: PartitionSpec, columns: Sequence[str]
) -> tuple[str, ...]:
    return tuple(partition[name] for name in columns)


def _filter_partitions(
    partitions: Sequence[PartitionSpec], columns: Sequence[str], values: set[tuple]
) -> list[PartitionSpec]:
    return [
        partition
        for partition in partitions
        if _get_partition_values(partition, columns) in values
    ]


def _partition_path_expr(columns: Iterable[str]) -> str:
    cast_exprs = ", ".join(
        f"CAST({quote_identifier(name)} AS string)" for name in columns
    )
    return f"concat_ws('/', {cast_exprs})"


def _build_partition_predicate(
    partitions: Sequence[PartitionSpec], column_types: Mapping[str, str]
) -> str:
    """Build a predicate of per-column IN lists for metastore pushdown, plus an exact path match."""
    if not partitions:
        return "false"
    predicates = []
    for name in partitions[0]:
        values = {
            f"CAST({quote_literal(partition[name])} AS {column_types[name]})"
            for partition in partitions
        }
        predicates.append(f"{quote_identifier(name)} IN ({', '.join(sorted(values))})")
    paths = ", ".join(
        quote_literal("/".join(partition.values())) for partition in partitions
    )
    return " AND ".join(
        [*predicates, f"{_partition_path_expr(partitions[0])} IN ({paths})"]
    )
