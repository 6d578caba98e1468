"""Retention jobs for date partitions, tables and individual projects' rows.

These jobs operate on tables and partitions, never paths: the catalog deletes the files it manages.
Each takes a reference time, ``as_of``, and is idempotent for that time.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from logweir.functions.times import as_utc
from logweir.operators.joins import lookup_join
from logweir.scratch import materialize
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable, PartitionSpec, new_load_id
from logweir.store.log_store import PARTITION_COLUMNS, LogStore

# Default retention periods for the store's date partitions and for unpartitioned tables.
PARTITION_RETENTION_DAYS = 90
TABLE_RETENTION_DAYS = 30


def get_retention_cutoff(as_of: date | datetime, days: int) -> date:
    """Return the oldest date to retain. A day expires ``days`` days after it ends."""
    if days < 0:
        raise ValueError("A retention period cannot be negative")
    return as_utc(as_of).date() - timedelta(days=days)


def expire_daily_partitions(
    table: LoadTable, as_of: date | datetime, days: int, dry_run: bool = False
) -> int:
    """Drop expired partitions one day at a time and return their count. No files are read."""
    expired_days = table.days(before=get_retention_cutoff(as_of, days))
    if dry_run:
        return sum(len(table.parts(**{table.day_column: day})) for day in expired_days)
    return sum(map(table.drop_day, expired_days))


def expire_partitions(
    store: LogStore,
    as_of: date | datetime,
    days: int = PARTITION_RETENTION_DAYS,
    dry_run: bool = False,
) -> int:
    """Drop the store's expired date partitions, based on event time."""
    return expire_daily_partitions(store.entries, as_of, days, dry_run)


def expire_tables(
    dataset: Dataset,
    as_of: date | datetime,
    days: int = TABLE_RETENTION_DAYS,
    dry_run: bool = False,
    tables_df: DataFrame | None = None,
) -> DataFrame:
    """Drop the unpartitioned tables that were created ``days`` or more days before ``as_of``.

    Partitioned tables expire by partition instead. Pass ``tables_df`` to override the catalog's
    creation times. Returns the table metadata with ``expires_at`` and a ``dropped`` flag.
    """
    if days < 0:
        raise ValueError("A retention period cannot be negative")
    tables_df = dataset.catalogue() if tables_df is None else tables_df
    expires_at = when(~col("is_partitioned"), col("created_at") + timedelta(days=days))
    expiry_df = tables_df.withColumn("expires_at", expires_at)
    if not dry_run:
        expired_df = expiry_df.filter(col("expires_at") <= as_utc(as_of)).select(
            "table_name"
        )
        for (name,) in expired_df.toLocalIterator():
            dataset.spark.sql(f"DROP TABLE IF EXISTS {dataset.qualify(name)}")
    existing_df = dataset.table_names().withColumn("dropped", lit(False))
    return expiry_df.join(existing_df, "table_name", "left").fillna(True, ["dropped"])


def expire_by_project(
    store: LogStore,
    projects_df: DataFrame,
    as_of: date | datetime,
    max_days: int = PARTITION_RETENTION_DAYS,
) -> DataFrame:
    """Delete rows that are older than their project's ``retention_days``.

    A project can shorten the store's retention period, ``max_days``, but not extend it. Row counts
    by project and partition determine what to rewrite: partitions with no expired rows are skipped,
    and fully expired ones are dropped without another scan. Returns each project's retention period
    and ``deleted`` row count.
    """
    retention_df = projects_df.select("project_id", "retention_days").filter(
        col("retention_days").between(1, max_days)
    )

    def flag_expired(df: DataFrame) -> DataFrame:
        age_days = datediff(lit(as_utc(as_of).date()), "log_date")
        return (
            lookup_join(df, retention_df, ["project_id"], "left")
            .fillna(max_days, ["retention_days"])
            .withColumn("expired", age_days > col("retention_days"))
        )

    table = store.entries
    partition_columns = [*PARTITION_COLUMNS, "load_id"]

    def count_project_rows(partitions: list[PartitionSpec]) -> DataFrame:
        return flag_expired(
            table.read(partitions).groupBy(*partition_columns, "project_id").count()
        )

    count_dfs = []
    for partitions in table.settled_steps(table.days()):
        count_dfs.append(counts_df := materialize(count_project_rows(partitions)))
        if affected_partitions := table.parts_matching(
            partitions, counts_df.filter("expired").select(*partition_columns)
        ):
            retained_partitions_df = counts_df.filter("NOT expired").select(
                *partition_columns
            )
            flagged_df = flag_expired(
                table.read(
                    table.parts_matching(affected_partitions, retained_partitions_df)
                )
            )
            table.replace(
                affected_partitions,
                flagged_df.filter("NOT expired"),
                new_load_id("retained"),
            )
    counts_df = reduce(DataFrame.unionByName, count_dfs or [count_project_rows([])])
    deleted_count = F.sum(when(col("expired"), col("count")).otherwise(0))
    return counts_df.groupBy("project_id", "retention_days").agg(
        deleted_count.alias("deleted")
    )
