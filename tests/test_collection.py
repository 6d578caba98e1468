"""Tests for routing, publishing, archiving and ingestion. Corrupt payloads are synthetic."""

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error

from logweir.collection.archive import Archive, write_archive_files
from logweir.collection.ingest import (
    backfill,
    counters_table,
    ingest_batch,
    start_ingest,
)
from logweir.collection.parse import parse
from logweir.collection.publish import publish_records
from logweir.collection.recovery import merge_replay, repair_quarantined_entries
from logweir.collection.routing import Route, start_forwarding
from logweir.plans.collection import stream_ingest
from logweir.plans.sql import with_common_ctes
from logweir.sources.tables import SCHEMAS
from logweir.sources.topic import Topic
from logweir.store.load_table import LoadTable
from logweir.store.log_store import LogStore
from tests.builders import (
    Crash,
    at,
    crash,
    make_payload,
    get_input_files,
    make_df,
    message,
    make_source_entry,
)
from tests.compare import collect_sorted_tuples


def make_messages_df(spark, *payloads):
    return make_df(
        spark, "topic_messages", [message(*pair) for pair in enumerate(payloads)]
    )


def entries(spark, *lines, **fields):
    rows = [
        make_source_entry(entry_id, line, **fields)
        for entry_id, line in enumerate(lines)
    ]
    return make_df(spark, "source_entries", rows)


def test_ingest_stores_every_valid_message(spark, tables):
    stored_df = stream_ingest(spark, tables.folder)
    expected_sql = """
        SELECT timestamp, severity, cut_message AS message, resource_type, project_id, trace_id,
               span_id, labels, resource_name, source_location, '1.0.0' AS pipeline_version, shard
        FROM storable"""
    tables.assert_same(stored_df.drop("ingestion_time"), with_common_ctes(expected_sql))
    assert stored_df.filter("ingestion_time IS NULL").isEmpty()


def test_ingest_resumes_without_data_loss_or_duplicates(
    spark, store, folder, monkeypatch
):
    topic = Topic(spark, f"{folder}/topic")
    checkpoint = f"{folder}/checkpoint"
    reports = []
    topic.publish(
        make_messages_df(spark, make_payload(), make_payload(), b"\xff\x00", "{}"),
        "first",
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr("logweir.collection.ingest.rejected", crash)
        start_ingest(topic.stream(), store, checkpoint).awaitTermination()
    with pytest.raises(StreamingQueryException, match="Crash"):
        start_ingest(topic.stream(), store, checkpoint, report=crash).awaitTermination()
    topic.publish(make_messages_df(spark, make_payload(at(days=-400))), "second")
    for _ in range(2):
        start_ingest(
            topic.stream(), store, checkpoint, report=reports.append
        ).awaitTermination()

    assert collect_sorted_tuples(store.read().select("timestamp")) == [
        (at(days=-400),),
        (at(),),
        (at(),),
    ]
    quarantined_df = store.quarantine.read().select("value", "reject_reason")
    assert collect_sorted_tuples(quarantined_df) == [
        (b"{}", "bad_timestamp"),
        (b"\xff\x00", "bad_utf8"),
    ]
    assert [(report.valid_logs, report.parse_errors) for report in reports] == [
        (3, 1),
        (1, 0),
    ]
    counters_df = counters_table(store).read().select("valid_logs", "parse_errors")
    assert collect_sorted_tuples(counters_df) == [(1, 0), (3, 1)]


def test_new_checkpoint_does_not_overwrite_earlier_batches(spark, store, folder):
    topic = Topic(spark, f"{folder}/topic")
    topic.publish(make_messages_df(spark, make_payload()), "only")
    for checkpoint in ("old", "new"):
        start_ingest(topic.stream(), store, f"{folder}/{checkpoint}").awaitTermination()
    assert store.read().count() == 2


def test_sources_can_forward_to_one_topic_concurrently(spark, folder):
    topic = Topic(spark, f"{folder}/topic")
    route = Route("error", ["gcs_bucket"])
    matching_payloads = [
        make_payload(severity="Alert"),
        make_payload(resource_type="gcs_bucket"),
    ]
    sources = [
        Topic(spark, f"{folder}/{name}", SCHEMAS["source_entries"]) for name in "abc"
    ]
    for load_id in ("first", "second"):
        for source in sources:
            source.publish(
                entries(
                    spark, *matching_payloads, make_payload(severity="WARNING"), "junk"
                ),
                load_id,
            )
        active_queries = [
            start_forwarding(
                source.stream(), topic, f"{source.folder.path}/checkpoint", route
            )
            for source in sources
        ]
        for query in active_queries:
            query.awaitTermination()
    assert collect_sorted_tuples(topic.read().select("value")) == sorted(
        (payload.encode(),) for payload in matching_payloads * 6
    )


@pytest.mark.parametrize("load_id", ["", "_hidden", "../elsewhere"])
def test_rejects_invalid_load_id(spark, store, folder, load_id):
    with pytest.raises(ValueError):
        Topic(spark, folder).publish(make_messages_df(spark, "{}"), load_id)
    with pytest.raises(ValueError):
        ingest_batch(make_messages_df(spark, "{}"), store, load_id)


def test_route_rejects_unknown_severity(spark):
    with pytest.raises(ValueError, match="VERBOSE"):
        Route("VERBOSE").select(entries(spark, "{}"))


def test_records_of_any_size_are_published_and_stored(spark, store, folder):
    texts = ['say "hi"\n\\ ü 😀 \x00', "x" * 11_000_000]
    rows = [
        {"record_id": record_id, "logged_at": at(), "message": text}
        for record_id, text in enumerate(texts)
    ]
    topic = Topic(spark, folder)
    records_df = make_df(spark, "app_records", rows)
    assert [publish_records(records_df, topic, "load") for _ in range(2)] == [2, 0]
    parsed_df = parse(topic.read()).select("timestamp", "message", "project_id")
    assert collect_sorted_tuples(parsed_df) == [(at(), text, None) for text in texts]
    assert (
        ingest_batch(topic.read(), store, "load").valid_logs
        == store.read().count()
        == 2
    )


def test_failed_publish_is_logged_and_can_be_retried(spark, folder, caplog):
    topic = Topic(spark, folder)
    records_df = make_df(spark, "app_records", [{"record_id": 1}])
    with pytest.raises(PySparkException, match="disk full"):
        publish_records(
            records_df.withColumn("message", raise_error("disk full")), topic, "load"
        )
    assert "Publishing load" in caplog.text and topic.read().isEmpty()
    assert publish_records(records_df, topic, "load") == 1


def test_message_ids_are_unique_across_producers(spark, folder):
    topic = Topic(spark, f"{folder}/out")
    source = Topic(spark, folder, SCHEMAS["source_entries"])
    for project in ("shop", "bank"):
        source.publish(
            entries(spark, make_payload(severity="ERROR"), source=project), project
        )
    start_forwarding(source.stream(), topic, f"{folder}/checkpoint").awaitTermination()
    records_df = make_df(spark, "app_records", [{"record_id": 0, "project_id": "shop"}])
    publish_records(records_df, topic, "applications")
    assert topic.read().select("message_id").distinct().count() == 3


def test_backlog_is_processed_oldest_first_in_bounded_batches(spark, store, folder):
    topic = Topic(spark, f"{folder}/topic")
    reports = []
    for message_count in (3, 1, 2):
        topic.publish(
            make_messages_df(spark, *[make_payload()] * message_count).coalesce(1),
            f"load-{message_count}",
        )
    stream_df = topic.stream(batch_bytes=1)
    start_ingest(stream_df, store, folder, report=reports.append).awaitTermination()
    assert [report.input_rows for report in reports] == [3, 1, 2]


def test_archive_compacts_only_partitions_before_cutoff(spark, dataset):
    archive = Archive(dataset)
    for load_id in ("first", "second"):
        daily_dfs = (
            entries(spark, "\ufeffmarked", load_id, received_at=at(days=day))
            for day in (0, 1)
        )
        archive.append(DataFrame.union(*daily_dfs), load_id)
    rows_before = collect_sorted_tuples(archive.read())
    archive.compact(before=at(days=1).date())
    assert [
        len(archive.table.parts(arrival_date=day)) for day in archive.table.days()
    ] == [1, 2]
    assert collect_sorted_tuples(archive.read()) == rows_before


def test_archive_preserves_raw_lines_and_expires_by_arrival_date(
    spark, dataset, folder, monkeypatch
):
    archive = Archive(dataset)
    source = Topic(spark, f"{folder}/in", SCHEMAS["source_entries"])
    lines = ["\ufeff\ufeffmarked", "", "", " ", "a\u2028b\x00", "\ufeff", "x" * 200_000]
    source.publish(entries(spark, *lines), "first")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patch.setattr(LoadTable, "_advance", crash)
        archive.start(source.stream(), f"{folder}/checkpoint").awaitTermination()
    source.publish(
        entries(spark, make_payload(at(days=-400)), received_at=at(days=1)), "second"
    )
    archive.start(source.stream(), f"{folder}/checkpoint").awaitTermination()

    first_day_df = archive.read().filter(col("arrival_date") == at().date())
    assert [line for *_, line in collect_sorted_tuples(first_day_df)] == sorted(lines)
    files = get_input_files(archive.read())
    assert [archive.expire(at(days=31)) for _ in range(2)] == [1, 0]
    retained_partition = "source_project=shop/arrival_date=2024-04-11"
    assert all(path.exists() == (retained_partition in str(path)) for path in files)


def test_backfill_is_idempotent(spark, store, folder):
    write_archive_files(
        entries(spark, make_payload(), make_payload(), "", "junk"), f"{folder}/lines"
    )
    for _ in range(2):
        assert backfill(store, f"{folder}/lines").parse_errors == 2
    assert (store.read().count(), store.quarantine.read().count()) == (2, 2)


def test_replay_inserts_only_missing_records(spark, store):
    existing_payload = make_payload(project=None, textPayload="x" * 1001)
    new_payload = make_payload(at(days=1))
    ingest_batch(
        make_messages_df(spark, existing_payload, existing_payload), store, "history"
    )
    files_before = get_input_files(store.read())
    replay_df = make_messages_df(spark, existing_payload, new_payload, new_payload)
    days = at().date(), at(days=1).date()
    assert collect_sorted_tuples(merge_replay(replay_df, store)) == [
        (days[0], 0, 1),
        (days[1], 1, 1),
    ]
    assert collect_sorted_tuples(merge_replay(replay_df, store)) == [
        (days[0], 0, 1),
        (days[1], 0, 2),
    ]
    assert (
        store.read().count() == 3
        and len(get_input_files(store.read()) ^ files_before) == 1
    )


@pytest.mark.parametrize(
    ("owner", "step"), [(LogStore, "append"), (LoadTable, "replace")]
)
def test_quarantined_entry_is_repaired_once_despite_crashes_and_redeliveries(
    spark, store, monkeypatch, owner, step
):
    ingest_batch(make_messages_df(spark, "{}", "{}", "junk"), store, "first")
    ingest_batch(
        make_messages_df(spark, "{}").select("value"), store, "without-publish-time"
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(owner, step, crash)
        repair_quarantined_entries(store)
    ingest_batch(make_messages_df(spark, "{}"), store, "redelivery")
    ingest_batch(make_df(spark, "topic_messages", [message(7, "{}")]), store, "later")
    for _ in range(2):
        repaired_df = repair_quarantined_entries(store).select(
            "message_id", "timestamp"
        )
        assert collect_sorted_tuples(repaired_df) == [(0, at()), (1, at()), (7, at())]
        assert store.read().count() == 3
        LoadTable.open(store.dataset, "repaired_entries").consolidate()
    quarantined_df = store.quarantine.read().select("message_id", "reject_reason")
    assert collect_sorted_tuples(quarantined_df) == [
        (None, "bad_timestamp"),
        (2, "bad_json"),
    ]
