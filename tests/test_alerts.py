"""Tests for the alert rules in batch mode and in streaming mode across repeated restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from logweir.monitoring.alerts import AlertPolicy, error_rate_incidents
from logweir.sources.topic import Topic
from logweir.store.load_table import LoadTable
from logweir.streaming.alerts import LiveAlerts
from tests.builders import at, crash, make_payload, make_df, message, make_record
from tests.compare import collect_sorted_tuples

# Number of errors out of the ten entries in each minute.
BREACH, ON_THRESHOLD, HEALTHY = 2, 1, 0

FIVE_BREACHES = dict.fromkeys(range(-2, 3), BREACH)

# Project -> (error count by minute offset from midnight, incidents as (opened, closed, status)).
CASES = {
    None: (FIVE_BREACHES | {3: HEALTHY}, [(3, 4, "recovered")]),
    "a gap breaks the run": (dict.fromkeys([0, 1, 2, 4, 5, 6], BREACH), []),
    "closes with the last minute": (
        dict.fromkeys(range(25, 30), BREACH),
        [(30, 60, "no_data")],
    ),
    "goes silent": (FIVE_BREACHES, [(3, 33, "no_data")]),
    "on the threshold": (dict.fromkeys(range(50, 60), ON_THRESHOLD), []),
    "recovers on the limit": (FIVE_BREACHES | {32: HEALTHY}, [(3, 33, "recovered")]),
    "recovers too late": (FIVE_BREACHES | {33: HEALTHY}, [(3, 33, "no_data")]),
    "renewed on the limit": (
        FIVE_BREACHES | {32: BREACH, 50: HEALTHY},
        [(3, 51, "recovered")],
    ),
    "reopens": (
        dict.fromkeys(range(11), BREACH) | {5: HEALTHY, 11: HEALTHY},
        [(5, 6, "recovered"), (11, 12, "recovered")],
    ),
    "still open": (dict.fromkeys(range(26, 31), BREACH), [(31, None, "open")]),
    "too short": (dict.fromkeys(range(4), BREACH) | {4: HEALTHY}, []),
}

ENTRIES = [
    (
        project,
        at(minutes=minute, seconds=second),
        "ERROR" if second < error_count else "INFO",
    )
    for project, (errors_by_minute, _) in CASES.items()
    for minute, error_count in errors_by_minute.items()
    for second in range(10)
]

EXPECTED_INCIDENTS = [
    (project, at(minutes=opened), closed and at(minutes=closed), status)
    for project, (_, incidents) in CASES.items()
    for opened, closed, status in incidents
]


@pytest.fixture
def logs(spark):
    rows = [
        make_record(
            timestamp,
            project_id=project,
            severity=severity,
            resource_type="pubsub_topic",
        )
        for project, timestamp, severity in ENTRIES
    ]
    return make_df(spark, "stored_logs", rows)


def test_incidents_open_and_close_under_default_policy(logs):
    assert collect_sorted_tuples(error_rate_incidents(logs)) == EXPECTED_INCIDENTS


def test_policy_and_evaluation_time_are_configurable(logs):
    logs = logs.filter("project_id = 'too short'")
    short_duration_policy = AlertPolicy(duration_s=61)
    assert collect_sorted_tuples(
        error_rate_incidents(logs, short_duration_policy, as_of=at(minutes=3))
    ) == [("too short", at(minutes=2), None, "open")]
    for non_firing_policy in (
        AlertPolicy("gcs_bucket", duration_s=0),
        AlertPolicy(threshold=0.2, duration_s=0),
    ):
        assert error_rate_incidents(logs, non_firing_policy).isEmpty()


def test_streaming_emits_open_incidents_and_converges_to_batch_result(
    spark, dataset, folder, monkeypatch
):
    topic, previous_cutoff = Topic(spark, f"{folder}/topic"), at(minutes=-10)
    for minute in (1, 22, 28, 60):
        new_messages = [
            message(
                message_id,
                make_payload(timestamp, project, severity=severity),
                timestamp,
            )
            for message_id, (project, timestamp, severity) in enumerate(ENTRIES)
            if previous_cutoff <= timestamp < at(minutes=minute, seconds=5)
        ]
        topic.publish(make_df(spark, "topic_messages", new_messages), f"until-{minute}")
        job = LiveAlerts(dataset, f"{folder}/checkpoint")
        if minute >= 28:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(LoadTable, "_advance", crash)
                job.run(topic.stream())
        job.run(topic.stream())
        previous_cutoff = at(minutes=minute, seconds=5)
        if minute == 28:
            assert (
                "goes silent",
                at(minutes=3),
                None,
                "open",
            ) in collect_sorted_tuples(job.read())
    job.finish()
    assert collect_sorted_tuples(job.read()) == EXPECTED_INCIDENTS
