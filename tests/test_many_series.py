"""Streaming jobs process many series with a bounded number of Python calls and bounded state."""

import math
from collections import Counter

from logweir.plans.streaming import stream_policy_incidents
from logweir.sources.tables import SCHEMAS
from logweir.sources.topic import Topic
from logweir.streaming import minutes
from logweir.streaming.alerts import LivePolicies
from logweir.streaming.anomalies import MetricAnomalies
from tests.builders import at, make_df, write_tables
from tests.compare import collect_sorted_tuples

# These IDs collide when cast to double, and the null ID shares a state key with some of them.
RESOURCES = [None, *range(2**60, 2**60 + 2000)]

HIGH_CPU_CONDITIONS = [(1, "busy", None, "cpu", 0.5, 120)]


def make_metric_point(resource, minute, value):
    return resource, "shop", "vm", "cpu", at(minutes=minute), value, at(minutes=minute)


def feed(job, folder, load_id, points) -> int:
    """Publish points, run the job, and return the maximum number of keys Python handled per batch."""
    source = Topic(job.spark, f"{folder}/points", SCHEMAS["metric_points"])
    source.publish(make_df(job.spark, "metric_points", points), load_id)
    stateful_query = job.run(source.stream())[1]
    states = [progress.stateOperators[0] for progress in stateful_query.recentProgress]
    return max(state.numRowsUpdated + state.numRowsRemoved for state in states)


def test_batched_series_track_incidents_independently(spark, dataset, folder):
    conditions = make_df(spark, "alert_conditions", HIGH_CPU_CONDITIONS)
    job = LivePolicies(dataset, f"{folder}/checkpoint", conditions)
    # (readings by minute, expected incidents). Only minutes before 10 are finalized at the restart.
    scenarios = [
        ({8: 1, 9: 1}, [(10, 40, "no_data")]),
        ({8: 1, 9: 1, 12: 0, 13: 0}, [(10, 13, "recovered")]),
        ({7: 0, 8: 0, 9: 1, 10: 1, 31: 1, 60: 1}, [(11, None, "open")]),
        ({5: 1, 6: 0, 7: 0, 8: 1, 10: 1}, []),
    ]
    first_load, second_load, expected = [], [], []
    for index, resource in enumerate(RESOURCES):
        readings, incidents = scenarios[index % len(scenarios)]
        for minute, value in readings.items():
            (first_load if minute <= 31 else second_load).append(
                make_metric_point(resource, minute, value)
            )
        expected += [
            (
                "busy",
                resource,
                at(minutes=opened),
                closed and at(minutes=closed),
                status,
            )
            for opened, closed, status in incidents
        ]
    python_calls = [
        feed(job, folder, "early", first_load),
        feed(job, folder, "late", second_load),
    ]
    job.finish()
    assert collect_sorted_tuples(job.read()) == expected
    assert max(python_calls) < len(RESOURCES) / 3


def test_minute_state_is_not_duplicated_per_condition(spark, dataset, folder):
    policies = ["busy", "strained", "", None]
    rules = [
        (condition_id, name, None, "cpu", 0.5, 120)
        for condition_id, name in enumerate(policies)
    ]
    rules += [rules[0], (9, "full", "vm", "disk", 0.5, 0)]
    # Each reading is (resource, resource type, metric, minute, value).
    counted = [
        (1, "vm", "cpu", 0, 1),
        (1, "vm", "cpu", 1, 0),
        (1, "pod", "cpu", 1, 1),
        (1, "vm", "cpu", 2, math.inf),
        (1, "pod", "cpu", 2, 0),
        (1, "vm", "cpu", 3, 0.5),
        (1, "pod", "cpu", 3, 0),
        (None, None, "cpu", 0, 1),
        (None, None, "cpu", 1, 1),
        (2, "vm", "disk", 0, 1),
    ]
    ignored = [
        (1, "vm", "cpu", 3, math.nan),
        (None, None, "cpu", 2, None),
        (2, None, "disk", 1, 0),
        (2, "pod", "disk", 90, 1),
        (2, "vm", "lag", 90, 1),
        (2, "vm", None, 90, 1),
    ]
    points = [
        (
            resource,
            "shop",
            resource_type,
            metric,
            at(minutes=minute),
            value,
            at(minutes=minute),
        )
        for resource, resource_type, metric, minute, value in 2 * counted + ignored
    ]
    source = Topic(spark, f"{folder}/points", SCHEMAS["metric_points"])
    source.publish(make_df(spark, "metric_points", points), "all")
    job = LivePolicies(
        dataset, f"{folder}/checkpoint", make_df(spark, "alert_conditions", rules)
    )
    agg_query, *_ = job.run(source.stream())
    job.finish()
    expected = [("full", 2, at(minutes=1), None, "open")]
    for name in policies:
        expected.append((name, 1, at(minutes=2), at(minutes=4), "recovered"))
        expected.append((name, None, at(minutes=2), None, "open"))
    assert Counter(collect_sorted_tuples(job.read())) == Counter(expected)
    assert agg_query.lastProgress.stateOperators[0].numRowsTotal == len(counted)


def test_batched_series_track_averages_independently(dataset, folder):
    job = MetricAnomalies(dataset, f"{folder}/checkpoint", smoothing=0.5, warm_up=2)
    points = [
        make_metric_point(resource, minute, baseline + delta)
        for baseline, resource in enumerate(RESOURCES)
        for minute, delta in {0: 0, 1: 2, 30: 9}.items()
    ]
    python_calls = feed(job, folder, "all", points)
    job.finish()
    assert collect_sorted_tuples(job.read()) == [
        (resource, "cpu", at(minutes=30), baseline + 9, baseline + 1)
        for baseline, resource in enumerate(RESOURCES)
    ]
    assert python_calls < len(RESOURCES) / 3


def test_state_is_bounded_by_slice_size_for_long_history(spark, tmp_path, monkeypatch):
    slice_rows = 100
    state_sizes = []
    original_run = LivePolicies.run

    def run_and_record_state(job, stream):
        agg_query, *_ = original_run(job, stream)
        state_sizes.extend(
            progress.stateOperators[0].numRowsTotal
            for progress in agg_query.recentProgress
        )

    rows_per_core = slice_rows // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(minutes, "SLICE_ROWS_PER_CORE", rows_per_core, raising=False)
    monkeypatch.setattr(LivePolicies, "run", run_and_record_state)
    points = [
        make_metric_point(1, minute, float(50 <= minute < 350)) for minute in range(400)
    ]
    tables = write_tables(
        tmp_path, metric_points=points, alert_conditions=HIGH_CPU_CONDITIONS
    )
    actual = stream_policy_incidents(spark, tables)
    assert collect_sorted_tuples(actual) == [
        ("busy", 1, at(minutes=52), at(minutes=351), "recovered")
    ]
    assert max(state_sizes) <= 1.5 * slice_rows
