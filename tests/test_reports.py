"""Compare report output with hand-computed expected rows."""

from logweir.analysis.services import latency_breakdown
from logweir.monitoring.alerts import policy_incidents
from logweir.plans.monitoring import outage_detection
from tests.builders import at, make_df, make_record, write_tables
from tests.compare import collect_sorted_tuples


def test_span_wait_time_includes_unnamed_children_but_not_self_references(spark):
    spans = {
        "a": {"component": "api", "latency_ms": "100"},
        "b": {"parent_span": "a", "latency_ms": "90"},
        "c": {"component": "loop", "parent_span": "c", "latency_ms": "40"},
    }
    rows = [
        make_record(labels=labels, trace_id="t", span_id=span)
        for span, labels in spans.items()
    ]
    assert collect_sorted_tuples(
        latency_breakdown(make_df(spark, "stored_logs", rows))
    ) == [
        ("shop", "api", 1, 100, 10, 0.1),
        ("shop", "loop", 1, 40, 40, 1.0),
    ]


def test_outage_detection_counts_only_errors_matching_policy(spark, tmp_path):
    logs = [
        make_record(
            at(minutes=minute),
            project_id=project,
            resource_type=resource_type,
            severity="ERROR",
        )
        for project, resource_type in (("shop", "pubsub_topic"), ("bank", "gcs_bucket"))
        for minute in range(6)
    ]
    reports = [(1, "shop", at(), at(minutes=6)), (2, "bank", at(), None)]
    folder = write_tables(tmp_path, stored_logs=logs, outage_reports=reports)
    assert collect_sorted_tuples(outage_detection(spark, folder)) == [
        (1, "shop", at(), 1, at(minutes=5), 300),
        (2, "bank", at(), 0, None, None),
    ]


def test_incident_opens_on_any_condition_and_recovers_when_last_alarm_ends(spark):
    conditions = [
        (1, "p", None, "cpu_load", 0.5, 120),
        (2, "p", None, "error_ratio", 0.5, 180),
    ]
    readings = {
        # A breach too short to trigger an alarm does not extend the incident.
        (1, "cpu_load"): [0.9, 0.9, 0.1, 0.1],
        (1, "error_ratio"): [0.1, 0.1, 0.9, 0.1],
        # Alternating breaches of different conditions do not add up to the required duration.
        (2, "cpu_load"): [0.9, 0.1, 0.9, 0.1],
        (2, "error_ratio"): [0.1, 0.9, 0.1, 0.9],
        (3, "error_ratio"): [0.5, 0.9, 0.9, 0.9],
        (4, "cpu_load"): [0.9, 0.9, 0.1, 0.1],
        (4, "error_ratio"): [0.9, 0.9, 0.9, 0.1],
    }
    points = [
        (
            resource,
            "shop",
            "gce_instance",
            metric,
            at(minutes=minute),
            value,
            at(minutes=minute),
        )
        for (resource, metric), values in readings.items()
        for minute, value in enumerate(values)
    ]
    actual = policy_incidents(
        make_df(spark, "metric_points", points),
        make_df(spark, "alert_conditions", conditions),
    )
    assert collect_sorted_tuples(actual) == [
        ("p", 1, at(minutes=2), at(minutes=3), "recovered"),
        ("p", 3, at(minutes=4), None, "open"),
        ("p", 4, at(minutes=2), at(minutes=4), "recovered"),
    ]
