"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import json
import shlex

import pytest

from logweir.cli import main
from logweir.sources.tables import table_path
from logweir.store.dataset import Dataset
from logweir.store.log_store import LogStore, StoreNotFound
from tests.builders import (
    at,
    make_payload,
    make_record,
    make_source_entry,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, folder):
    """Return a CLI runner that expands {table} placeholders to synthetic input table paths."""
    lines = [make_payload(severity="ERROR", trace="t")] * 2 + [
        make_payload(),
        '{"severity":"ALERT"}',
    ]
    rows_by_table = {
        "source_entries": [
            make_source_entry(entry_id, line) for entry_id, line in enumerate(lines)
        ],
        "app_records": [
            {"record_id": 9, "logged_at": at(days=-5), "project_id": "app"}
        ],
        "stored_logs": [make_record(at(days=-200))],
        "source_projects": [{"project_id": "app", "retention_days": 1}],
        "log_sinks": [(1, "shop", "paging", "ERROR")],
        "metric_points": [(1, "shop", "gce_instance", "cpu_load", at(), 0.5, at())],
        "alert_conditions": [(1, "busy", None, "cpu_load", 0.4, 0)],
    }
    tables_dir = write_tables(tmp_path, **rows_by_table)
    placeholders = {name: table_path(tables_dir, name) for name in rows_by_table} | {
        "tables": tables_dir,
        "work": folder,
    }
    return lambda command: main(shlex.split(command.format(**placeholders)), spark)


def test_store_lifecycle(spark, run, folder):
    store_args = "--project ops-prod --dataset central_logs"
    ingest_command = (
        f"ingest {store_args} --topic {{work}}/topic --checkpoint {{work}}/ingest"
    )
    with pytest.raises(StoreNotFound):
        run(ingest_command)
    run(f"create-store {store_args} --location {{work}}/dataset")
    store = LogStore(Dataset(spark, "ops_prod_central_logs"))
    run(
        "forward --sources {source_entries} --topic {work}/topic --checkpoint {work}/forward"
    )
    run("publish --records {app_records} --topic {work}/topic --load-id apps")
    steps = [
        (ingest_command, 3),
        (
            f"archive {store_args} --sources eu={{source_entries}} --checkpoint {{work}}/archive",
            3,
        ),
        (
            f"backfill {store_args} --archive-folder {{work}}/dataset/raw_archive/source_project=eu",
            6,
        ),
        (f"load {store_args} --records {{stored_logs}} --load-id old", 7),
        (f"replay {store_args} --topic {{work}}/topic", 7),
        (f"consolidate {store_args} --table quarantine", 7),
        (f"repair {store_args}", 8),
        (f"compact {store_args} --before 2024-04-11", 8),
        (f"remove-copies {store_args}", 5),
        (f"reshard {store_args} --shards 2", 5),
        (f"upgrade-schema {store_args}", 5),
        (f"rollup {store_args} --records {{stored_logs}} --number 0", 5),
        (f"downsample {store_args} --points {{metric_points}} --since 2024-04-10", 5),
        (f"erase {store_args} --tenants nobody --request-id case-1", 5),
        (
            f"sql {store_args} --statement 'SELECT * FROM stored_logs' --start 2024-04-10",
            5,
        ),
        (f"expire-partitions {store_args} --as-of 2024-04-11 --dry-run", 5),
        (f"expire-partitions {store_args} --as-of 2024-04-11", 4),
        (
            f"expire-projects {store_args} --as-of 2024-04-11 --register {{source_projects}}",
            3,
        ),
        (f"expire-archive {store_args} --as-of 2024-04-12 --days 1", 3),
        (f"expire-tables {store_args} --as-of 2999-01-01", 3),
        (f"count {store_args} --save {{work}}/counts", 3),
        (
            f"scan {store_args} --project-id shop --severity ERROR --save {{work}}/found",
            3,
        ),
    ]
    for command, expected_count in steps:
        run(command)
        assert store.read().count() == expected_count, command
    run("plan error_rate --folder dataset:ops_prod_central_logs --save {work}/rates")
    expected_counts = {"counts": 2, "found": 1, "rates": 2}
    assert {
        name: spark.read.parquet(f"{folder}/{name}").count() for name in expected_counts
    } == expected_counts
    assert spark.table("ops_prod_central_logs.raw_archive").isEmpty()


def test_streaming_jobs_share_topic_and_dataset(spark, run, dataset):
    run(
        "forward --sources {source_entries} --topic {work}/topic --checkpoint {work}/forward"
    )
    topic_args = "--topic {work}/topic"
    args_by_job = {
        "alerts": f"{topic_args} --threshold 0.5",
        "counts": topic_args,
        "error-rate": topic_args,
        "sessions": topic_args,
        "status": f"{topic_args} --register {{source_projects}}",
        "dedupe": f"{topic_args} --output-topic {{work}}/unique",
        "forwarding-delay": f"{topic_args} --sources {{source_entries}}",
        "anomalies": "--points {metric_points}",
        "policies": "--points {metric_points} --conditions {alert_conditions}",
    }
    for job, job_args in args_by_job.items():
        run(
            f"live-{job} --dataset {dataset.name} --checkpoint {{work}}/{job} {job_args}"
        )
    expected_counts = dict(
        untimely_entries=2, project_status=1, payload_chains=2, forwarding_delays=3
    )
    assert {
        table: spark.table(dataset.qualify(table)).count() for table in expected_counts
    } == expected_counts


def test_ingest_lines_streams_text_files(run, store, tmp_path):
    (tmp_path / "lines").mkdir()
    # The second line is deliberately invalid UTF-8.
    (tmp_path / "lines" / "today.json").write_bytes(
        make_payload().encode() + b"\r\n\xff\n"
    )
    ingest_args = "--folder {tables}/lines --checkpoint {work}"
    run(f"ingest-lines --dataset {store.dataset.name} {ingest_args}")
    assert store.read().count() == 1
    assert store.quarantine.read().first().value == b"\xff"


def test_ingest_accepts_any_streaming_source(run, store):
    source_args = "--source-format rate-micro-batch --source-options rowsPerBatch=5"
    column_mapping = (
        "message_id=value publish_time=timestamp value=to_json(struct(timestamp))"
    )
    store_args = f"--dataset {store.dataset.name} --checkpoint {{work}}"
    run(f"ingest {store_args} {source_args} --source-columns {column_mapping}")
    assert store.read().filter("log_date = '1970-01-01'").count() == 5


def test_file_source_is_configurable_and_resumes_from_checkpoint(run, store, tmp_path):
    (tmp_path / "feed").mkdir()
    source_args = (
        "--topic {tables}/feed --source-format json --source-schema 'log string'"
    )
    store_args = f"--dataset {store.dataset.name} --checkpoint {{work}}"
    for file_name, payload in (("first", make_payload()), ("second", "")):
        (tmp_path / "feed" / file_name).write_text(json.dumps({"log": payload}))
        run(f"ingest {store_args} {source_args} --source-columns value=log")
    assert store.read().count() == 1
    (rejected_row,) = store.quarantine.read().collect()
    assert (
        rejected_row.message_id,
        rejected_row.value,
        rejected_row.reject_reason,
    ) == (None, b"", "bad_json")


def test_fan_out_partitions_output_by_destination(spark, run, folder):
    run("fan-out --entries {source_entries} --sinks {log_sinks} --output {work}/out")
    assert spark.read.parquet(f"{folder}/out/to=paging").count() == 3


def test_plan_accepts_options_and_drops_temporary_database(spark, run, folder):
    databases_before = spark.sql("SHOW DATABASES").collect()
    run("plan partition_retention --folder {tables} --days 1000 --save {work}/result")
    assert spark.read.parquet(f"{folder}/result").first().entries_after == 1
    assert spark.sql("SHOW DATABASES").collect() == databases_before
