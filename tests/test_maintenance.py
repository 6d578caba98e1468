"""Rewrites never lose or duplicate rows, even after a crash; retention only drops expired data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from logweir.store import retention
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable, RowCountMismatch
from logweir.store.log_store import LogStore
from logweir.store.maintenance import (
    compact,
    summarize_files,
    remove_duplicates,
    reshard,
)
from logweir.store.rollup import HourlyRollup
from tests.builders import Crash, at, crash, get_input_files, make_df, make_record
from tests.compare import collect_sorted_tuples

LAST_DAY = at(days=2).date()


@pytest.fixture
def scattered(spark, store):
    """Populate the store with three days of logs for two projects in one shard, two files per day."""
    for load_index in range(2):
        rows = [
            make_record(at(days=d, hours=load_index), project_id=p)
            for d in range(3)
            for p in (None, "")
        ]
        store.append(make_df(spark, "stored_logs", rows))
    return store


def files_per_day(store) -> list[int]:
    return [
        num_files
        for _, _, num_files, _ in collect_sorted_tuples(summarize_files(store.read()))
    ]


def test_compaction_rewrites_completed_days_once(scattered):
    expected_rows = collect_sorted_tuples(scattered.read())
    files_before = get_input_files(scattered.read())
    assert compact(scattered, LAST_DAY) == 2
    assert files_per_day(scattered) == [1, 1, 2]
    assert collect_sorted_tuples(scattered.read()) == expected_rows
    assert all(path.exists() == (str(LAST_DAY) in str(path)) for path in files_before)
    assert compact(scattered, LAST_DAY) == 0


def test_large_partition_is_compacted_into_multiple_files(spark, store):
    day_df = make_df(
        spark,
        "stored_logs",
        [make_record(message=str(number)) for number in range(100)],
    )
    for _ in range(12):
        store.append(day_df)
    compact(
        store,
        LAST_DAY,
        target_bytes=summarize_files(store.read()).first().bytes // 4 + 1,
    )
    assert 1 < files_per_day(store)[0] <= 4
    assert store.read().count() == 1200


def test_large_partition_files_are_range_partitioned_by_project(spark, store, settings):
    def get_project_range_per_file() -> list[tuple]:
        grouped_by_file = store.read().groupBy("_metadata.file_path")
        return collect_sorted_tuples(
            grouped_by_file.agg(F.min("project_id"), F.max("project_id")).drop(
                "file_path"
            )
        )

    reshard(store, 1)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    day_df = make_df(
        spark,
        "stored_logs",
        [make_record(project_id=f"p{n * 7 % 100:02}") for n in range(100)],
    )
    store.append(day_df)
    initial_ranges = get_project_range_per_file()
    store.append(day_df)
    compact(
        store,
        LAST_DAY,
        target_bytes=summarize_files(store.read()).first().bytes // 3 + 1,
    )
    for ranges in (initial_ranges, get_project_range_per_file()):
        assert len(ranges) > 2 and all(
            left[1] <= right[0] for left, right in pairwise(ranges)
        )


def count_rows_via_sql(store) -> tuple[int, int]:
    """Return the row counts a new reader sees across all shard tables and in the combined view."""
    shard_total = (
        LogStore(store.dataset).shard_counts().agg(F.sum("entries")).first()[0]
    )
    return shard_total, store.spark.table(store.dataset.qualify("stored_logs")).count()


@pytest.mark.parametrize("step", ["_insert", "_advance", "drop"])
def test_compaction_can_be_retried_after_crash_at_any_step(
    scattered, monkeypatch, step
):
    expected_rows = collect_sorted_tuples(scattered.read())
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(LoadTable, step, crash)
        compact(scattered, LAST_DAY)
    assert count_rows_via_sql(scattered) == (12, 12)
    compact(scattered, LAST_DAY)
    assert collect_sorted_tuples(scattered.read()) == expected_rows
    assert files_per_day(scattered) == [1, 1, 2]


def test_resharding_can_be_retried_after_crash_at_any_step(scattered, monkeypatch):
    steps = (LoadTable, "_advance"), (LogStore, "switch_to"), (Dataset, "table_names")
    for (target_class, step), expected_shards in zip(steps, (4, 4, 8)):
        with monkeypatch.context() as patch, pytest.raises(Crash):
            patch.setattr(target_class, step, crash)
            reshard(LogStore(scattered.dataset), 8)
        assert (
            count_rows_via_sql(scattered) == (12, 12)
            and LogStore(scattered.dataset).shards == expected_shards
        )
    reshard(LogStore(scattered.dataset), 8)
    assert count_rows_via_sql(scattered) == (12, 12)


def test_upsert_is_atomic_on_crash_at_any_step(spark, dataset, monkeypatch):
    rollup = HourlyRollup(dataset)
    logs = make_df(spark, "stored_logs", [make_record()])
    rollup.merge(logs, 0)
    for step, expected_entries in (("_insert", 1), ("_advance", 1), ("_finish", 2)):
        with monkeypatch.context() as patch, pytest.raises(Crash):
            patch.setattr(LoadTable, step, crash)
            rollup.merge(logs, 1)
        current_df = spark.table(dataset.qualify("hourly_rollup_current"))
        assert collect_sorted_tuples(current_df.select("entries")) == [
            (expected_entries,)
        ]


def test_partition_listing_for_batch_and_expiry_does_not_grow_with_history(
    spark, store, monkeypatch
):
    partition_counts = []
    original_parts = LoadTable.parts

    def spy_parts(table, **filters):
        partition_counts.append(len(partitions := original_parts(table, **filters)))
        return partitions

    def count_listed_partitions(day: int) -> int:
        partition_counts.clear()
        for _ in range(2):
            store.append(make_df(spark, "stored_logs", [make_record(at(days=day))]))
        compact(store, at(days=day + 1).date())
        assert retention.expire_partitions(store, at(days=day + 91)) == 1
        return sum(partition_counts)

    monkeypatch.setattr(LoadTable, "parts", spy_parts)
    baseline_count = count_listed_partitions(-2)
    for _ in range(4):
        store.append(
            make_df(
                spark, "stored_logs", [make_record(at(days=day)) for day in range(25)]
            )
        )
    assert count_listed_partitions(-1) == baseline_count < 10


def test_load_retried_after_compaction_is_idempotent(spark, scattered, monkeypatch):
    late_df = make_df(
        spark, "stored_logs", [make_record(project_id="", message="late")]
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(LoadTable, "_advance", crash)
        scattered.append(late_df, "late")
    for _ in range(2):
        compact(scattered, LAST_DAY)
        scattered.append(late_df, "late")
        assert scattered.read().filter("message = 'late'").count() == 1


def test_unfinished_append_blocks_resharding_until_abandoned(
    spark, scattered, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(LoadTable, "_advance", crash)
        scattered.append(make_df(spark, "stored_logs", [make_record()]), "dead")
    assert count_rows_via_sql(scattered) == (12, 12)
    with pytest.raises(RuntimeError, match="unfinished"):
        reshard(scattered, 2)
    scattered.entries.abandon("dead")
    reshard(scattered, 2)
    assert scattered.read().count() == 12
    with pytest.raises(ValueError):
        scattered.entries.abandon(scattered.entries.parts()[0]["load_id"])


def test_rewrite_preserves_concurrently_appended_rows(spark, scattered):
    table = scattered.entries
    partitions = table.settled_parts()
    scattered.append(make_df(spark, "stored_logs", [make_record(project_id="")]))
    table.replace(partitions, table.read(partitions), "rewrite", same_count=True)
    assert scattered.read().count() == 13


def test_appends_and_compaction_can_run_concurrently(spark, scattered):
    late_df = make_df(
        spark,
        "stored_logs",
        [make_record(at(days=day), project_id="") for day in range(3)],
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [pool.submit(compact, scattered, LAST_DAY)]
        futures += [pool.submit(scattered.append, late_df) for _ in range(12)]
    for future in futures:
        future.result()
    assert scattered.read().count() == 12 + 12 * 3


def test_rewrite_rolls_back_on_row_count_mismatch(scattered):
    table = scattered.entries
    files_before = get_input_files(scattered.read())
    partitions = table.settled_parts()
    with pytest.raises(RowCountMismatch):
        table.replace(
            partitions,
            table.read(partitions).filter("project_id = ''"),
            "lossy",
            same_count=True,
        )
    assert get_input_files(scattered.read()) == files_before


def test_deduplication_rewrites_only_days_with_duplicates(spark, scattered):
    expected_rows = collect_sorted_tuples(scattered.read())
    files_before = get_input_files(scattered.read())
    duplicate = make_record(project_id=None, ingestion_time=at())
    scattered.append(make_df(spark, "stored_logs", [duplicate] * 3))
    assert (
        collect_sorted_tuples(
            remove_duplicates(scattered, since=LAST_DAY).select("copies")
        )
        == [(1,)] * 4
    )
    deduplicated_df = remove_duplicates(scattered)
    assert collect_sorted_tuples(deduplicated_df.select("copies")) == [(1,)] * 11 + [
        (4,)
    ]
    assert (
        collect_sorted_tuples(scattered.read())
        == collect_sorted_tuples(deduplicated_df.drop("copies"))
        == expected_rows
    )
    assert len(files_before & get_input_files(scattered.read())) == 4
    assert remove_duplicates(scattered).filter("copies > 1").isEmpty()


def test_resharding_applies_to_existing_rows_tables_and_later_appends(spark, store):
    logs = make_df(
        spark, "stored_logs", [make_record(project_id=f"proj-{n}") for n in range(40)]
    )
    store.append(logs)
    for num_loads, num_shards in enumerate((8, 3), start=2):
        reshard(store, num_shards)
        store.append(logs)
        counts = [row.entries for row in store.shard_counts().collect()]
        assert (
            len(counts) == num_shards and all(counts) and sum(counts) == 40 * num_loads
        )
        assert store.scan("proj-7").count() == num_loads
    assert not spark.catalog.tableExists(store.shard_table(4))


def test_partition_expires_ninety_days_after_end_of_day(scattered):
    files_before = get_input_files(scattered.read())
    expires_at = at(days=91)
    assert (
        retention.expire_partitions(scattered, expires_at - timedelta(microseconds=1))
        == 0
    )
    assert retention.expire_partitions(scattered, expires_at, dry_run=True) == 2
    assert retention.expire_partitions(scattered, expires_at) == 2
    assert all(
        path.exists() != (str(at().date()) in str(path)) for path in files_before
    )
    assert retention.expire_partitions(scattered, expires_at) == 0


def test_far_future_partitions_do_not_expire(spark, store):
    logs = make_df(spark, "stored_logs", [make_record()])
    store.append(
        logs.withColumn("timestamp", lit("9999-12-31 23:00:00-10:00").cast("timestamp"))
    )
    assert retention.expire_partitions(store, at()) == 0


def test_project_retention_deletes_only_that_projects_expired_rows(spark, scattered):
    projects_df = make_df(
        spark, "source_projects", [{"project_id": "", "retention_days": 1}]
    )
    files_before = get_input_files(scattered.read())
    summary_df = retention.expire_by_project(scattered, projects_df, LAST_DAY)
    assert collect_sorted_tuples(summary_df) == [(None, 90, 0), ("", 1, 2)]
    files_after = get_input_files(scattered.read())
    assert len(files_before & files_after) == 4 and not any(
        path.exists() for path in files_before - files_after
    )
    retention.expire_by_project(scattered, projects_df, LAST_DAY)
    assert (
        get_input_files(scattered.read()) == files_after
        and scattered.read().count() == 10
    )


def test_only_expired_unpartitioned_tables_are_dropped(spark, scattered):
    dataset = scattered.dataset
    now = datetime.now(UTC)
    spark.range(3).write.saveAsTable(dataset.qualify("extract"))
    files = get_input_files(spark.table(dataset.qualify("extract")))

    def expire_tables_after(days: int, **options) -> list[str]:
        result = retention.expire_tables(dataset, now + timedelta(days=days), **options)
        return [row.table_name for row in result.collect() if row.dropped]

    assert expire_tables_after(29) == expire_tables_after(31, dry_run=True) == []
    assert expire_tables_after(31) == ["extract"]
    assert not any(path.exists() for path in files)
    assert expire_tables_after(31) == [] and scattered.read().count() == 12
