"""Tests for the log store's layout, validation and partition pruning."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from logweir.plans.monitoring import error_rate
from logweir.schema import ENTRY_COLUMNS, ENTRY_SCHEMA, RECORD_COLUMNS
from logweir.store.log_store import (
    CLUSTER_COLUMNS,
    LogStore,
    SchemaMismatch,
    StoreNotFound,
)
from logweir.store.maintenance import upgrade_schema
from logweir.store.ranged_sql import run_sql
from logweir.store.rollup import HourlyRollup
from tests.builders import at, get_input_files, make_df, get_physical_plan, make_record
from tests.compare import collect_sorted_tuples

# One project per shard, for shards 1 to 4.
PROJECTS = ("proj-0", "proj-6", "proj-2", "proj-1")


def make_logs_df(spark, rows):
    return make_df(spark, "stored_logs", rows)


def make_three_day_logs_df(spark):
    return make_logs_df(
        spark,
        [make_record(at(days=d), project_id=p) for d in range(3) for p in PROJECTS],
    )


def corrupt_files(store, unless: str) -> None:
    """Corrupt every file whose path does not match `unless`, so that reading it fails the test."""
    for path in get_input_files(store.read()):
        if not re.search(unless, str(path)):
            path.write_bytes(b"x" * path.stat().st_size)


def test_opening_missing_store_raises(dataset):
    with pytest.raises(StoreNotFound):
        LogStore(dataset)
    assert dataset.table_names().isEmpty()


def test_create_preserves_existing_rows_and_shards(spark, dataset):
    LogStore.create(dataset, shards=2).append(make_three_day_logs_df(spark))
    assert [
        row.entries for row in LogStore.create(dataset).shard_counts().collect()
    ] == [6, 6]


def test_invalid_rows_fail_entire_append(spark, store):
    valid_df = make_three_day_logs_df(spark)
    for invalid_df in (
        valid_df.drop("labels"),
        valid_df.withColumn("severity", lit(3)),
    ):
        with pytest.raises(SchemaMismatch):
            store.append(invalid_df)
    with pytest.raises(PySparkException, match="needs a timestamp"):
        store.append(valid_df.union(make_logs_df(spark, [make_record(None)])))
    assert not get_input_files(store.read())


def test_append_keeps_duplicate_rows_but_is_idempotent_per_load_id(spark, store):
    for load_id in ("first", "second", "first"):
        store.append(make_three_day_logs_df(spark), load_id)
    assert store.read().count() == 24


def test_shard_table_exposes_record_columns_and_prunes_other_shards(spark, store):
    store.append(make_three_day_logs_df(spark))
    corrupt_files(store, unless="shard=3")
    table = spark.sql(f"SELECT * FROM {store.dataset.name}.real_time_logs_shard_3")
    assert tuple(table.columns) == RECORD_COLUMNS
    assert [row.project_id for row in table.collect()] == ["proj-2"] * 3


def test_scan_prunes_shard_and_date_partitions(spark, store):
    store.append(make_three_day_logs_df(spark))
    corrupt_files(store, unless="shard=4/log_date=2024-04-11")
    actual = store.scan("proj-1", "INFO", start=at(days=1), end=at(days=2))
    assert collect_sorted_tuples(actual.select("timestamp")) == [(at(days=1),)]
    assert "EqualTo(severity,INFO)" in get_physical_plan(actual)


def test_reports_and_sql_prune_date_partitions(spark, store):
    store.append(make_three_day_logs_df(spark))
    corrupt_files(store, unless="log_date=2024-04-11")
    rates = error_rate(
        spark, f"dataset:{store.dataset.name}@2024-04-11..2024-04-11T06:00"
    )
    assert collect_sorted_tuples(rates.select("window_start")) == [(at(days=1),)] * 4
    single_day_sql = (
        f"SELECT * FROM {store.dataset.name}.dated_logs WHERE log_date = '2024-04-11'"
    )
    assert len(spark.sql(single_day_sql).collect()) == 4


def test_ranged_sql_filters_by_exact_timestamp_and_prunes_date_partitions(spark, store):
    store.append(make_three_day_logs_df(spark))
    assert run_sql(store, "SELECT count(*) FROM stored_logs").first()[0] == 12
    corrupt_files(store, unless="log_date=2024-04-11")
    statement = "WITH own AS (SELECT * FROM real_time_logs_shard_3) SELECT * FROM own"
    full_day_df = run_sql(store, statement, at(days=1), at(days=2))
    offset_start_df = run_sql(store, statement, at(days=1, microseconds=1), at(days=2))
    assert tuple(full_day_df.columns) == RECORD_COLUMNS
    assert collect_sorted_tuples(full_day_df.select("timestamp", "project_id")) == [
        (at(days=1), "proj-2")
    ]
    assert offset_start_df.collect() == []
    assert not spark.catalog.tableExists("real_time_logs_shard_3")


def test_files_are_sorted_by_cluster_columns(spark, store):
    rng = Random(1)
    rows = [
        make_record(**{name: rng.choice("abcd") for name in CLUSTER_COLUMNS})
        for _ in range(300)
    ]
    store.append(make_logs_df(spark, rows))
    for path in get_input_files(store.read()):
        stored_rows = pq.ParquetFile(path).read(list(CLUSTER_COLUMNS)).to_pylist()
        keys = [[row[name] for name in CLUSTER_COLUMNS] for row in stored_rows]
        assert keys == sorted(keys)


def test_schema_upgrade_adds_columns_without_rewriting_files(spark, dataset):
    store = LogStore.create(dataset, schema=ENTRY_SCHEMA)
    new_schema_df = make_logs_df(
        spark, [make_record(project_id="proj-0", pipeline_version="1.0.0")]
    )
    store.append(new_schema_df.select(*ENTRY_COLUMNS))
    old_files = get_input_files(store.read())
    with pytest.raises(SchemaMismatch, match="ingestion_time"):
        store.append(new_schema_df)
    assert upgrade_schema(store) == ["ingestion_time", "pipeline_version"]
    assert upgrade_schema(store) == []
    store.append(new_schema_df)
    assert old_files < get_input_files(store.read())
    versions = spark.table(store.shard_table(1)).select("pipeline_version")
    assert collect_sorted_tuples(versions) == [(None,), ("1.0.0",)]
    with pytest.raises(SchemaMismatch):
        upgrade_schema(store, ENTRY_SCHEMA)


def test_rollup_merge_is_idempotent_and_rewrites_only_affected_dates(spark, dataset):
    rollup = HourlyRollup(dataset)
    rollup.merge(
        make_logs_df(
            spark, [make_record(at(days=day), project_id=None) for day in (0, 1)]
        ),
        0,
    )
    old_files = get_input_files(rollup.read())
    for _ in range(2):
        rollup.merge(
            make_logs_df(
                spark, [make_record(at(minutes=59), project_id=None, severity="alert")]
            ),
            1,
        )
    assert collect_sorted_tuples(rollup.read()) == [
        (None, at(), 2, 1, 0, 1),
        (None, at(days=1), 1, 0, 0, 0),
    ]
    assert len(old_files & get_input_files(rollup.read())) == 1
