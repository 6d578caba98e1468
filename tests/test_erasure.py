"""Erasure deletes only the requested tenants' entries from all files and resumes after a crash."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from logweir.collection.archive import Archive
from logweir.collection.erasure import erase_tenants
from logweir.collection.ingest import ingest_batch
from logweir.store.load_table import LoadTable
from tests.builders import (
    Crash,
    at,
    crash,
    get_input_files,
    make_df,
    message,
    get_physical_plan,
    make_record,
    make_source_entry,
)
from tests.compare import collect_sorted_tuples

# Synthetic labels and log lines. Some are nested too deeply for Spark's built-in JSON parser.
DEEPLY_NESTED_JSON = "[" * 1500 + "]" * 1500
ERASED_LABELS = [
    '{"tenant":"t2"}',
    '{"tenant":"t2"}',
    r'{"tenant":"t2"}',
    '{"tenant":"other","tenant":"ü"}',
    '{"tenant":"t2","deep":' + DEEPLY_NESTED_JSON + "}",
]
RETAINED_LABELS = [
    '{"tenant":"t20"}',
    '{"tenant":"T2"}',
    '{"tenant":["t2"]}',
    '{"tenant":"t2","tenant":7,"deep":' + DEEPLY_NESTED_JSON + "}",
    '{"inner":{"tenant":"t2"}}',
    "null",
    "null",
]
MALFORMED = [
    "",
    '﻿{"labels":{"tenant":"t2"}}',
    '{"labels":{"tenant":"t2"},"resource":1}',
]
TENANTS = ["t2", "ü", "7"]
DAY, NEXT_DAY = at().date(), at(days=1).date()
EXPECTED_AUDIT_ROWS = [
    ("archive", "shop", DAY, 5, 10, 3),
    ("archive", "shop", NEXT_DAY, 0, 1, 0),
    ("store", None, DAY, 1, 0, 0),
    ("store", "shop", DAY, 5, 7, 0),
    ("store", "shop", NEXT_DAY, 0, 1, 0),
]


def make_log_lines(labels):
    return [f'{{"labels":{text}}}' for text in labels]


@pytest.fixture
def archive(spark, store) -> Archive:
    """Create an archive in the store's dataset and load the same labels into both."""
    records = [
        make_record() | {"labels": labels} for labels in ERASED_LABELS + RETAINED_LABELS
    ]
    records += [
        make_record(at(days=1)),
        make_record(labels={"tenant": "t2"}, project_id=None),
    ]
    store.append(make_df(spark, "stored_logs", records))
    entries = [
        make_source_entry(0, line)
        for line in make_log_lines(ERASED_LABELS + RETAINED_LABELS) + MALFORMED
    ]
    entries.append(make_source_entry(1, "{}", at(days=1)))
    archive = Archive(store.dataset)
    archive.append(make_df(spark, "source_entries", entries), "history")
    return archive


def assert_only_retained_rows_remain(store, archive):
    assert sorted(row.labels for row in store.read().collect()) == sorted(
        [*RETAINED_LABELS, "{}"]
    )
    expected_lines = [*make_log_lines(RETAINED_LABELS), *MALFORMED, "{}"]
    assert sorted(row.line for row in archive.read().collect()) == sorted(
        expected_lines
    )


def test_erasure_deletes_only_tenant_entries_and_skips_unaffected_days(
    spark, store, archive
):
    undated_messages = [
        message(0, line)
        for line in make_log_lines([ERASED_LABELS[0], RETAINED_LABELS[0]])
    ]
    ingest_batch(make_df(spark, "topic_messages", undated_messages), store, "undated")
    files_before = (
        get_input_files(store.read())
        | get_input_files(archive.read())
        | get_input_files(store.quarantine.read())
    )
    audit_rows = collect_sorted_tuples(erase_tenants(store, archive, TENANTS, "case-1"))
    assert audit_rows == [
        *EXPECTED_AUDIT_ROWS[:2],
        ("quarantine", None, DAY, 1, 1, 0),
        *EXPECTED_AUDIT_ROWS[2:],
    ]
    assert_only_retained_rows_remain(store, archive)
    unaffected_files = {path for path in files_before if str(NEXT_DAY) in str(path)}
    assert {path for path in files_before if path.exists()} == unaffected_files != set()


def test_erasure_rewrites_store_in_one_scan_and_preserves_sort_order(
    spark, store, monkeypatch
):
    rows = [
        make_record(at(days=day), project_id=project, severity=severity)
        | {"labels": labels}
        for day in (0, 1)
        for project in ("shop", "", None)
        for severity in ("WARNING", None, "ERROR")
        for labels in (
            ERASED_LABELS[0],
            RETAINED_LABELS[0],
            RETAINED_LABELS[0],
            "",
            None,
        )
    ]
    store.append(make_df(spark, "stored_logs", rows))
    expected_rows = Counter(
        row for row in store.read().collect() if row.labels != ERASED_LABELS[0]
    )
    files_before = get_input_files(store.read())
    plans = {}
    original_insert = LoadTable._insert

    def spy_insert(table, rows, load_id):
        plans[table.name] = get_physical_plan(rows, "simple")
        original_insert(table, rows, load_id)

    monkeypatch.setattr(LoadTable, "_insert", spy_insert)
    erase_tenants(store, Archive(store.dataset), TENANTS, "case-1")
    assert Counter(store.read().collect()) == expected_rows
    assert len(get_input_files(store.read())) <= len(files_before)
    for path in get_input_files(store.read()):
        severities = pq.ParquetFile(path).read()["severity"].fill_null("").to_pylist()
        assert severities == sorted(severities)
    assert plans["log_entries"].count("FileScan") == 1
    # Range partitioning would evaluate the input a second time to sample it.
    assert "rangepartitioning" not in plans["log_entries"]


def test_interrupted_erasure_resumes_without_double_counting(
    store, archive, monkeypatch
):
    for step in ("replace", "_finish"):
        with monkeypatch.context() as patch, pytest.raises(Crash):
            patch.setattr(LoadTable, step, crash)
            erase_tenants(store, archive, TENANTS, "case-1")
    for _ in range(2):
        assert (
            collect_sorted_tuples(erase_tenants(store, archive, TENANTS, "case-1"))
            == EXPECTED_AUDIT_ROWS
        )
    assert_only_retained_rows_remain(store, archive)


def test_unfinished_load_blocks_erasure(spark, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(LoadTable, "_advance", crash)
        store.append(make_df(spark, "stored_logs", [make_record()]))
    with pytest.raises(RuntimeError, match="unfinished"):
        erase_tenants(store, Archive(store.dataset), TENANTS, "case-1")
