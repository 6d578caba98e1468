"""Streaming jobs match batch results for any micro-batching, recover from crashes, and evict old state."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logweir.monitoring.alerts import policy_incidents
from logweir.plans.sql import load_statements
from logweir.plans.streaming import stream_metric_anomalies
from logweir.sources.replay import replay
from logweir.sources.tables import SCHEMAS, read_table
from logweir.sources.topic import Topic
from logweir.store.load_table import LoadTable
from logweir.streaming.alerts import LivePolicies
from logweir.streaming.dedupe import Deduplicator
from logweir.streaming.forwarding import ForwardingDelay
from logweir.streaming.job import is_timely
from logweir.streaming.sessions import TraceSessions
from logweir.streaming.status import ProjectStatus
from logweir.streaming.windows import SlidingErrorRate, WindowCounts
from tests.builders import (
    at,
    crash,
    make_payload,
    get_input_files,
    make_df,
    message,
    make_source_entry,
)
from tests.compare import collect_dicts, collect_sorted_tuples


@pytest.fixture
def topic(spark, folder) -> Topic:
    return Topic(spark, f"{folder}/topic")


def feed(job, topic, *messages):
    """Publish messages as a single load and run the job until it has processed them."""
    load_id = f"from-{messages[0]['message_id']}"
    topic.publish(make_df(topic.spark, "topic_messages", list(messages)), load_id)
    return job.run(topic.stream())


def make_timely_message(message_id, event_time, **fields):
    return message(message_id, make_payload(event_time, **fields), event_time)


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_live_policies_match_batch_result_across_micro_batches_and_crash(
    spark, awkward, dataset, folder, monkeypatch
):
    table_names = "metric_points", "alert_conditions"
    points, conditions = (
        read_table(spark, awkward.folder, name) for name in table_names
    )
    for index, streams in enumerate(
        replay(spark, awkward.folder, "metric_points", min_slices=3)
    ):
        job = LivePolicies(dataset, folder, conditions)
        if index == 2:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(LoadTable, "forget", crash)
                job.run(*streams)
        job.run(*streams)
    job.finish()
    timely_points = points.filter(is_timely("sampled_at", "received_at"))
    assert (
        collect_sorted_tuples(job.read())
        == collect_sorted_tuples(policy_incidents(timely_points, conditions))
        != []
    )
    assert job.untimely.read().count() == points.count() - timely_points.count() > 0


def test_alarms_close_per_condition_and_adjacent_alarms_merge(spark, dataset, folder):
    rules = [(1, "busy", None, "cpu", 0.5, 0), (2, "busy", None, "lag", 0.5, 0)]
    conditions = make_df(spark, "alert_conditions", rules)
    # Maps each resource to its (minute, metric, value) readings.
    series = {
        1: [(0, "cpu", 1), (1, "lag", 0)],
        2: [(0, "cpu", 1), (1, "cpu", 0), (1, "lag", 1), (2, "lag", 0), (3, "cpu", 1)],
        3: [(0, "cpu", 1), (5, "lag", 1), (30, "lag", 0)],
        4: [(0, "cpu", 1), (30, "lag", 1), (61, "lag", 0)],
        5: [(70, "cpu", 1), (71, "lag", 1), (90, "lag", 0)],
    }
    rows = [
        (resource, "shop", "vm", metric, at(minutes=minute), value, at(minutes=minute))
        for resource, readings in series.items()
        for minute, metric, value in readings
    ]
    points = make_df(spark, "metric_points", rows)
    source = Topic(spark, f"{folder}/points", SCHEMAS["metric_points"])
    source.publish(points, "all")
    job = LivePolicies(dataset, f"{folder}/checkpoint", conditions)
    job.run(source.stream())
    job.finish()
    expected = [
        ("busy", 1, at(minutes=1), at(minutes=31), "no_data"),
        ("busy", 2, at(minutes=1), at(minutes=3), "recovered"),
        ("busy", 2, at(minutes=4), at(minutes=34), "no_data"),
        ("busy", 3, at(minutes=1), at(minutes=31), "recovered"),
        ("busy", 4, at(minutes=1), at(minutes=61), "no_data"),
        ("busy", 5, at(minutes=71), None, "open"),
    ]
    assert (
        collect_sorted_tuples(job.read())
        == collect_sorted_tuples(policy_incidents(points, conditions))
        == expected
    )


def test_messages_with_same_id_are_deduplicated_by_payload(
    spark, dataset, folder, topic
):
    output = Topic(spark, f"{folder}/output")
    job = Deduplicator(dataset, f"{folder}/checkpoint", output)
    feed(job, topic, message(1, "a"), message(2, "a"), message(2, "b"))
    assert collect_sorted_tuples(output.read().select("message_id", "value")) == [
        (1, b"a"),
        (2, b"b"),
    ]


def test_future_dated_entry_does_not_advance_watermark(dataset, folder, topic):
    job = WindowCounts(dataset, f"{folder}/checkpoint")
    feed(
        job,
        topic,
        message(1, make_payload(at(days=9))),
        message(2, make_payload(at(seconds=600))),
    )
    feed(job, topic, message(3, make_payload(at(seconds=-600))))
    (query,) = feed(job, topic, make_timely_message(4, at(hours=5)))
    window_starts = [at(minutes=-10), at(minutes=10), at(hours=5)]
    assert collect_sorted_tuples(job.read().select("window_start", "entries")) == [
        (s, 1) for s in window_starts
    ]
    assert collect_sorted_tuples(job.untimely.read().select("message_id")) == [(1,)]
    assert count_state_rows(query) == 0


def test_redelivery_in_later_batch_is_deduplicated(dataset, folder, topic):
    job = SlidingErrorRate(dataset, folder)
    error_message = make_timely_message(1, at(), severity="ERROR")
    feed(job, topic, error_message)
    feed(job, topic, make_timely_message(2, at()), error_message)
    assert collect_sorted_tuples(job.read().select("total", "rate")) == [(2, 0.5)] * 5
    (query,) = feed(job, topic, make_timely_message(3, at(hours=5)))
    assert count_state_rows(query) == 1 + 5


def test_sparse_hours_write_few_files_and_skewed_hour_is_split_across_tasks(
    spark, dataset, folder, topic
):
    num_hours = 12
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hour_project_pairs = [
        (hour, project) for hour in range(num_hours) for project in ("shop", "", None)
    ]
    hour_project_pairs += [(0, f"project-{index}") for index in range(100)]
    messages = [
        make_timely_message(
            index, at(hours=hour, minutes=10), project=project, severity="error"
        )
        for index, (hour, project) in enumerate(hour_project_pairs)
    ]
    # Synthetic invalid payloads that cannot be stored.
    messages += [message(-1, ""), message(-2, b"\xff"), message(-3, None)]
    job = SlidingErrorRate(dataset, folder)
    feed(job, topic, *messages, *messages)
    assert Counter(collect_sorted_tuples(job.read())) == Counter(
        (
            project,
            at(hours=hour, minutes=start),
            at(hours=hour, minutes=start + 5),
            1,
            1,
            1.0,
        )
        for hour, project in hour_project_pairs
        for start in range(6, 11)
    )
    files = get_input_files(job.read())
    assert len(files) < num_hours + num_partitions
    assert sum("hour=0" in path.parts for path in files) > 1


def test_late_entry_merges_two_sessions_even_after_finish(dataset, folder, topic):
    job = TraceSessions(dataset, folder)
    feed(
        job,
        topic,
        make_timely_message(1, at(), trace="t"),
        make_timely_message(2, at(seconds=600), trace="t"),
    )
    job.finish()
    assert job.read().count() == 2
    after_gap = at(seconds=900, microseconds=1)
    late_message = message(
        3, make_payload(at(seconds=300), trace="t", severity="ERROR"), at(seconds=900)
    )
    feed(
        job,
        topic,
        late_message,
        make_timely_message(4, after_gap, trace="t"),
        make_timely_message(5, at(hours=5), trace="open"),
    )
    assert collect_sorted_tuples(job.read()) == [
        ("t", at(), at(seconds=600), 3, 1),
        ("t", after_gap, after_gap, 1, 0),
    ]


def test_deduplicator_emits_payload_immediately_and_expires_its_state(
    spark, dataset, folder, topic
):
    output = Topic(spark, f"{folder}/output")
    job = Deduplicator(dataset, f"{folder}/checkpoint", output)
    # Synthetic bytes that are not valid UTF-8.
    payload = b"\xff\x00"
    feed(job, topic, message(1, payload))
    assert collect_sorted_tuples(output.read().select("value")) == [(payload,)]
    feed(job, topic, message(2, payload, at(seconds=600)))
    feed(
        job,
        topic,
        message(3, payload, at(seconds=1200)),
        message(4, payload, at(seconds=1801)),
    )
    assert collect_sorted_tuples(output.read().select("message_id", "value")) == [
        (1, payload),
        (4, payload),
    ]
    assert collect_sorted_tuples(job.read().select("message_id", "deliveries")) == [
        (1, 3),
        (4, 1),
    ]
    assert job.chains.read().filter("active").count() == 1


@pytest.mark.parametrize("order", ["emem", "eemm", "mmee"])
def test_forwarding_delay_is_independent_of_stream_arrival_order(
    spark, dataset, folder, topic, order
):
    matched = make_payload(severity="ERROR")
    unmatched = make_payload(severity="ALERT")
    source = Topic(spark, f"{folder}/source", SCHEMAS["source_entries"])
    loads = {
        "e": [
            [make_source_entry(1, matched), make_source_entry(2, unmatched)],
            [make_source_entry(3, matched, at(hours=1))],
        ],
        "m": [
            [message(1, matched, at(seconds=-1)), message(2, matched, at(seconds=600))],
            [message(3, unmatched, at(seconds=601)), message(4, matched, at(hours=1))],
        ],
    }
    job = ForwardingDelay(dataset, f"{folder}/checkpoint")
    for index, side in enumerate(order):
        target, table = (
            (source, "source_entries") if side == "e" else (topic, "topic_messages")
        )
        target.publish(make_df(spark, table, loads[side].pop(0)), f"load-{index}")
        job.run(source.stream(), topic.stream())
    assert collect_sorted_tuples(job.read().select("entry_id", "delay_us")) == [
        (1, 600e6),
        (2, None),
        (3, 0),
    ]
    assert job.delays.read().filter("waiting").isEmpty()
    assert job.matchable.read().count() == 1


def test_job_keeps_running_with_processing_time_trigger(spark, dataset, folder, topic):
    job = ProjectStatus(dataset, folder, make_df(spark, "source_projects", []))
    (query,) = job.run(topic.stream(), every="100 milliseconds")
    try:
        for load_number in (1, 2):
            topic.publish(
                make_df(
                    spark, "topic_messages", [make_timely_message(load_number, at())]
                ),
                f"load-{load_number}",
            )
            query.processAllAvailable()
            assert job.read().agg(F.sum("entries")).first()[0] == load_number
    finally:
        query.stop()


def test_streaming_anomalies_match_single_pass_reference(spark, tables):
    series = defaultdict(dict)
    for point in collect_dicts(read_table(spark, tables.folder, "metric_points")):
        reading = point["reading"]
        sampled_at = point["sampled_at"]
        timely = abs(sampled_at - point["received_at"]).total_seconds() <= 600
        if timely and reading is not None and math.isfinite(reading):
            max_by_minute = series[point["resource_id"], point["metric"]]
            minute = sampled_at.replace(second=0, microsecond=0)
            max_by_minute[minute] = max(reading, max_by_minute.get(minute, reading))

    expected = []
    for key, max_by_minute in series.items():
        (_, mean), *remaining = sorted(max_by_minute.items())
        variance = 0.0
        for prior_count, (minute, reading) in enumerate(remaining, start=1):
            delta = reading - mean
            if prior_count >= 10 and 0 < 9 * variance < delta * delta:
                expected.append((*key, minute, reading, mean))
            mean = mean + 0.1 * delta
            variance = 0.9 * (variance + 0.1 * delta * delta)
    assert expected
    assert collect_sorted_tuples(
        stream_metric_anomalies(spark, tables.folder)
    ) == sorted(expected)
