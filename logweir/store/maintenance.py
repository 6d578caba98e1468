"""Store maintenance jobs: compaction, deduplication, resharding and schema upgrades.

Interrupted jobs are safe to rerun. Run only one maintenance job at a time.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, struct, when
from pyspark.sql.types import StructType

from logweir.functions.records import shard_of
from logweir.operators.joins import lookup_join
from logweir.schema import ENTRY_COLUMNS, RECORD_SCHEMA
from logweir.scratch import materialize, materialize_with_metrics
from logweir.store.load_table import (
    LoadTable,
    PartitionSpec,
    RowCountMismatch,
    new_load_id,
)
from logweir.store.log_store import (
    ENTRIES_TABLE,
    PARTITION_COLUMNS,
    LogStore,
    SchemaMismatch,
    create_entries_table,
    entries_table,
)

TARGET_FILE_BYTES = 512 * 2**20

# Approximate number of single-file (shard, day) partitions per compaction task.
_DAYS_PER_TASK = 8


def summarize_files(entries_df: DataFrame) -> DataFrame:
    """Return the ``files`` count and total ``bytes`` per shard and day for a scan of the store."""
    files_df = entries_df.select(
        *PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size"
    )
    return (
        files_df.distinct()
        .groupBy(*PARTITION_COLUMNS)
        .agg(count("*").cast("int").alias("files"), F.sum("file_size").alias("bytes"))
    )


def compact(
    store: LogStore, before: date, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact partitions older than ``before`` that have too many files for their size.

    Ingestion can run concurrently: late-arriving entries for those days are left untouched.
    Returns the number of (shard, day) partitions rewritten.
    """
    batches = store.entries.settled_steps(store.entries.days(before=before))
    return sum(
        _compact_partitions(store.entries, partitions, target_bytes)
        for partitions in batches
    )


def _compact_partitions(
    table: LoadTable, partitions: list[PartitionSpec], target_bytes: int
) -> int:
    """Compact small partitions to one file each; range-partition large ones by the sort columns."""
    is_large = col("wanted") > 1
    fragmented_df, metrics = materialize_with_metrics(
        summarize_files(table.read(partitions))
        .withColumn("wanted", ceil(col("bytes") / target_bytes))
        .filter(col("files") >= 2 * col("wanted")),
        days=count("*"),
        small_days=count_if(~is_large),
        ranges=F.sum(when(is_large, col("wanted"))),
    )
    if not metrics["days"]:
        return 0
    small_partitions, large_partitions = (
        table.parts_matching(partitions, days_df.select(*PARTITION_COLUMNS))
        for days_df in (fragmented_df.filter(~is_large), fragmented_df.filter(is_large))
    )
    num_tasks = metrics["small_days"] // _DAYS_PER_TASK + 1
    small_df = table.read(small_partitions).repartition(num_tasks, *PARTITION_COLUMNS)
    # Use the file row index as a tiebreaker to avoid skew when many rows share the same sort key.
    range_columns = [*PARTITION_COLUMNS, *table.sorted_by, "row_index"]
    large_df = table.read(large_partitions).select("*", "_metadata.row_index")
    large_df = large_df.repartitionByRange(metrics["ranges"] or 1, *range_columns).drop(
        "row_index"
    )
    load_id = new_load_id("compacted")
    table.replace(
        small_partitions + large_partitions,
        small_df.union(large_df),
        load_id,
        balance=False,
        same_count=True,
    )
    return metrics["days"]


def deduplicate_entries(records_df: DataFrame) -> DataFrame:
    """Return the earliest ingested row for each entry, with its occurrence count in ``copies``.

    Rows are duplicates if all ten entry columns match. Partial aggregation combines duplicates
    before the shuffle, so a heavily duplicated entry does not cause skew.
    """
    partition_columns = [
        name for name in PARTITION_COLUMNS if name in records_df.columns
    ]
    earliest = F.min(struct("ingestion_time", "pipeline_version"))
    return (
        records_df.groupBy(*ENTRY_COLUMNS, *partition_columns)
        .agg(earliest.alias("earliest"), count("*").alias("copies"))
        .select(*ENTRY_COLUMNS, "earliest.*", *partition_columns, "copies")
    )


def remove_duplicates(store: LogStore, since: date | None = None) -> DataFrame:
    """Deduplicate the store from ``since`` onward and return the entries with their ``copies``.

    The aggregation is materialized once and written back only for partitions that had duplicates.
    """
    table = store.entries
    result_dfs = [deduplicate_entries(table.read([]))]
    for partitions in table.settled_steps(table.days(since=since)):
        deduplicated_df = materialize(deduplicate_entries(table.read(partitions)))
        affected_days_df = (
            deduplicated_df.filter(col("copies") > 1)
            .select(*PARTITION_COLUMNS)
            .distinct()
        )
        if affected_partitions := table.parts_matching(partitions, affected_days_df):
            replacement_df = lookup_join(
                deduplicated_df, affected_days_df, PARTITION_COLUMNS, "left_semi"
            )
            table.replace(
                affected_partitions, replacement_df, new_load_id("deduplicated")
            )
        result_dfs.append(deduplicated_df)
    return reduce(DataFrame.unionByName, result_dfs)


def reshard(store: LogStore, shards: int) -> None:
    """Redistribute the store across a new number of shards. Stop ingestion gracefully first.

    Rows are copied to a new table, and the views switch to it only if the row counts match.
    """
    old_table, dataset = store.entries, store.dataset
    if old_table.unfinished_appends():
        raise RuntimeError(
            "A load is unfinished; complete or abandon it before resharding"
        )
    # Alternate between two names. A table with the inactive name is left from an interrupted run.
    new_name = (
        f"{ENTRIES_TABLE}_resharded"
        if old_table.name == ENTRIES_TABLE
        else ENTRIES_TABLE
    )
    entries_table(dataset, new_name).destroy()
    new_table = create_entries_table(dataset, new_name, store.schema, shards)
    new_table.append(
        old_table.read().withColumn("shard", shard_of(shards=shards)),
        new_load_id("resharded"),
    )
    if (old_count := old_table.read().count()) != (
        new_count := new_table.read().count()
    ):
        new_table.destroy()
        raise RowCountMismatch(
            f"{old_table.name}: read {old_count} rows but wrote {new_count}"
        )
    new_table.adopt_loads(old_table)
    store.switch_to(new_table)
    old_table.destroy()


def upgrade_schema(store: LogStore, schema: StructType = RECORD_SCHEMA) -> list[str]:
    """Add the columns in ``schema`` that are missing from the store, and return their names.

    No files are rewritten: existing rows read as null in the new columns.
    """
    current_schema = store.schema
    if changed_columns := [
        field.name for field in current_schema if field not in schema.fields
    ]:
        raise SchemaMismatch(
            f"Columns can only be added, but these would change: {changed_columns}"
        )
    missing_columns = StructType(
        [field for field in schema if field.name not in current_schema.names]
    )
    if missing_columns.fields:
        store.spark.sql(
            f"ALTER TABLE {store.entries.sql_name} ADD COLUMNS ({missing_columns.toDDL()})"
        )
    store.widen_views()
    return missing_columns.names
