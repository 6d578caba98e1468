"""Plans that load the stored logs into a store and then query or maintain it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, lit

from logweir.functions.records import SHARD_TABLE_PREFIX, shard_of
from logweir.functions.times import as_utc
from logweir.operators.joins import null_safe_join
from logweir.plans.defaults import AS_OF
from logweir.plans.shared import count_rows, build_scratch_store
from logweir.scratch import materialize
from logweir.sources.tables import read_table
from logweir.store import maintenance, retention
from logweir.store.dataset import Dataset
from logweir.store.log_store import PARTITION_COLUMNS
from logweir.store.ranged_sql import run_sql
from logweir.store.rollup import HourlyRollup

# Ingestion dates that start the second, third and fourth incremental loads of the hourly rollup.
LOAD_STARTS = (date(2024, 4, 1), date(2024, 4, 8), date(2024, 4, 14))

# (start, end) time ranges for the severity summary; None means unbounded.
REPORT_RANGES = {
    "recent": (datetime(2024, 4, 14, 23), None),
    "week": (datetime(2024, 3, 28, 18, 30), datetime(2024, 4, 4, 18, 30)),
    "all": (None, None),
}


def sharded_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the store and return summary statistics per shard and day."""
    return (
        build_scratch_store(spark, folder)
        .read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("entries"),
            countDistinct("project_id").alias("projects"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def shard_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each shard table using SQL."""
    return build_scratch_store(spark, folder).shard_counts()


def store_sql_range(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the shard tables by severity, running one SQL query over several time ranges."""
    store = build_scratch_store(spark, folder)
    union_sql = " UNION ALL ".join(
        f"SELECT {shard} AS shard, * FROM {SHARD_TABLE_PREFIX}{shard}"
        for shard in range(1, store.shards + 1)
    )
    statement = f"""
        SELECT shard, severity, count(*) AS entries, count(DISTINCT project_id) AS projects,
               min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
        FROM ({union_sql}) GROUP BY shard, severity"""
    results = (
        run_sql(store, statement, *bounds).select(lit(name).alias("range_name"), "*")
        for name, bounds in REPORT_RANGES.items()
    )
    return reduce(DataFrame.union, results)


def clustered_scan(
    spark: SparkSession,
    folder: str,
    project_id: str = "ostrel-checkout-prod",
    severity: str = "ERROR",
    resource_type: str = "pubsub_topic",
    start: datetime = datetime(2024, 2, 1, 12),
    end: datetime = datetime(2024, 4, 14, 23, 30),
) -> DataFrame:
    """Return entries filtered by project, severity, resource type and time range."""
    return build_scratch_store(spark, folder).scan(
        project_id, severity, resource_type, start, end
    )


def partition_retention(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    days: int = retention.PARTITION_RETENTION_DAYS,
) -> DataFrame:
    """Drop expired partitions and report each partition's row count before and after."""
    store = build_scratch_store(spark, folder)
    keys = list(PARTITION_COLUMNS)
    counts_before = materialize(count_rows(store.read(), keys, "entries_before"))
    retention.expire_partitions(store, as_of, days)
    return (
        counts_before.withColumn(
            "expired", col("log_date") < retention.get_retention_cutoff(as_of, days)
        )
        .join(count_rows(store.read(), keys, "entries_after"), keys, "left")
        .fillna(0, ["entries_after"])
    )


def project_retention(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Apply each project's retention period and report deleted and retained row counts."""
    store = build_scratch_store(spark, folder)
    projects = read_table(spark, folder, "source_projects")
    deleted = retention.expire_by_project(store, projects, as_of)
    retained = (
        store.read()
        .groupBy("project_id")
        .agg(count("*").alias("kept"), F.min("timestamp").alias("oldest_kept"))
    )
    return null_safe_join(deleted, retained, ["project_id"], "left").fillna(0, ["kept"])


def dedupe_store(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the store and return each entry with its original number of copies."""
    return maintenance.remove_duplicates(build_scratch_store(spark, folder)).drop(
        *PARTITION_COLUMNS
    )


def reshard_store(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Reshard the store and report each project's old and new shard."""
    store = build_scratch_store(spark, folder)
    old_shard = shard_of(shards=store.shards).alias("old_shard")
    maintenance.reshard(store, shards)
    moved = (old_shard != col("new_shard")).alias("moved")
    return (
        store.read()
        .groupBy("project_id", col("shard").alias("new_shard"))
        .agg(count("*").alias("entries"), countDistinct("log_date").alias("days"))
        .select("project_id", old_shard, "new_shard", moved, "entries", "days")
    )


def hourly_rollup_upsert(
    spark: SparkSession, folder: str, load_starts: Sequence[date] = LOAD_STARTS
) -> DataFrame:
    """Upsert the stored logs into an hourly rollup incrementally, in ingestion order."""
    logs = read_table(spark, folder, "stored_logs")
    ingested_at = col("ingestion_time")
    rollup = HourlyRollup(Dataset.scratch(spark))
    for load_id, (start, end) in enumerate(
        pairwise([None, *map(as_utc, load_starts), None])
    ):
        df = logs.filter(ingested_at >= start) if start else logs
        rollup.merge(
            df.filter(ingested_at.isNull() | (ingested_at < end)) if end else df,
            load_id,
        )
    return rollup.read()
