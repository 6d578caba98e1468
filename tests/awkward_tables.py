"""Random input tables that cover the edge cases the schemas allow.

All data is synthetic, including the corrupt payloads. Values are drawn from small pools and
timestamps lie on a coarse grid around the dates used by the query plans, so that nulls, ties,
duplicates and exact boundary values are common.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from tests.builders import message, make_source_entry

DAYS = [
    datetime(*day, tzinfo=UTC)
    for day in [(1970, 1, 1), (2024, 1, 16), (2024, 3, 16), (2024, 3, 18), (2024, 4, 1)]
]
LAST_DAYS = [datetime(2024, 4, day, tzinfo=UTC) for day in (8, 11, 14, 15)]

PROJECTS = (
    ["ostrel-checkout-prod"] * 8 + ["shop"] * 3 + ["SHOP", "", "unknown", "ü/x=y", None]
)
SOURCES = [
    "ostrel-checkout-prod",
    "shop",
    "",
    "a b/c=d%41'ü",
    "__HIVE_DEFAULT_PARTITION__",
    "007",
]
SEVERITIES = (
    ["ERROR"] * 5 + ["INFO"] * 3 + ["critical", "Warning", "DEBUG", "ERROR ", "", None]
)
RESOURCE_TYPES = ["pubsub_topic"] * 8 + [
    "gcs_bucket",
    "k8s_container",
    "K8S_CONTAINER",
    "",
    None,
]
TEXTS = ["retry 7 failed"] * 8 + [
    "Lease\nEXPIRED",
    "release expired",
    "lease_expired dry",
    "élease expiredé",
    'job a1b2 said "no"\t<*>',
    "😀" * 1000,
    "😀" * 1001,
    "\uffff",
    "",
    None,
]
SPANS = [*"abcdefgh", "", None]
TRACES = ["stuck"] * 10 + [f"t{i}" for i in range(60)] + ["", None]
EDGE_CASE_JSON = [
    None,
    "",
    "{",
    "null",
    '["component"]',
    '{"component":1}',
    "{'component':'api'}",
]
EDGE_CASE_JSON += [
    '{"component":"api","file":"a.py"} junk',
    '{"version":"1","version":"3"}',
]
MALFORMED = [
    "",
    " ",
    "test log",
    "{}",
    "[]",
    "null",
    "{} {}",
    '{"resource":null}',
    "\ufeff{}",
]
READINGS = [0.5] * 12 + [0.1, 0.0, 0.99, -1.0, 900.0, math.nan, math.inf, None]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    entries = _generate_source_entries(rng)
    return {
        "stored_logs": _generate_stored_logs(rng),
        "source_entries": entries,
        "topic_messages": _generate_topic_messages(rng, entries),
        "app_records": _generate_app_records(rng),
        "metric_points": _generate_metric_points(rng),
        "outage_reports": _generate_outage_reports(rng),
        **_generate_reference_tables(rng),
    }


def _random_timestamp(rng: Random, days: list[datetime], minutes: int = 6) -> datetime:
    half_minutes = rng.randint(-2 * minutes, 2 * minutes) + rng.choice([0] * 9 + [72])
    jitter_us = rng.choice([0, 0, 0, 1, -1])
    return rng.choice(days) + timedelta(
        seconds=30 * half_minutes, microseconds=jitter_us
    )


def _random_delay(rng: Random) -> timedelta:
    return timedelta(
        seconds=rng.choice([0, 0, 1, 30, 600, -600, 600.000001, -601, 86400])
    )


def _random_labels(rng: Random) -> dict:
    choices = {
        "component": ["api", "queue", "db", "", 7],
        "version": ["1", "2", "10", None],
        "tenant": ["a", "", "😀", "\uffff"],
        "latency_ms": ["5", "007", "250", "1234567890", "5\n", 12, "-1"],
        "parent_span": [*SPANS, "gone"],
        "caused_by": [None] * 1500 + TRACES + ["elsewhere"],
        "a.b": [{"z": [1, {}], "a": {"b": {"c": {"d": True}}}}],
    }
    return {
        key: rng.choice(values) for key, values in choices.items() if rng.random() < 0.7
    }


def _generate_stored_logs(rng: Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        timestamp = _random_timestamp(rng, DAYS + LAST_DAYS)
        labels = json.dumps(_random_labels(rng))
        location = {
            "file": rng.choice(["a.py", "", 3]),
            "function": rng.choice(["run", None, 4]),
            "line": rng.choice([42, "42", "042", 42.0, -1, "x", 1234567890]),
        }
        row = {
            "timestamp": timestamp,
            "severity": rng.choice(SEVERITIES),
            "message": rng.choice(TEXTS),
            "resource_type": rng.choice(RESOURCE_TYPES),
            "project_id": rng.choice(PROJECTS),
            "trace_id": rng.choice(TRACES),
            "span_id": rng.choice(SPANS),
            "labels": rng.choice([labels] * 60 + EDGE_CASE_JSON),
            "resource_name": rng.choice(["", None, "api"]),
            "source_location": rng.choice([json.dumps(location)] * 30 + EDGE_CASE_JSON),
        }
        for _ in range(rng.choice([1] * 8 + [2, 3])):
            ingested_at = rng.choice([timestamp + _random_delay(rng)] * 5 + [None])
            version = rng.choice(["1.0.0", "0.9", "", None])
            rows.append(
                {**row, "ingestion_time": ingested_at, "pipeline_version": version}
            )
    return rows


def _random_log_line(rng: Random, arrival_time: datetime) -> str:
    tz = timezone(timedelta(minutes=rng.choice([0, 600, -210])))
    fields = {
        "timestamp": (arrival_time - _random_delay(rng))
        .astimezone(tz)
        .isoformat(rng.choice("T ")),
        "severity": rng.choice(SEVERITIES),
        rng.choice(["textPayload", "message"]): rng.choice(
            [*TEXTS, 42, {"b": 1, "a": "ü"}]
        ),
        "resource": {
            "type": rng.choice(RESOURCE_TYPES),
            "labels": {"project_id": rng.choice(PROJECTS)},
        },
        "labels": rng.choice([_random_labels(rng), None, "text", [1]]),
        "resource.type": "dotted",
        "trace": rng.choice(TRACES),
    }
    payload = {key: value for key, value in fields.items() if rng.random() < 0.95}
    return rng.choice(
        [json.dumps(payload, ensure_ascii=rng.random() < 0.5)] * 100 + MALFORMED
    )


def _generate_source_entries(rng: Random) -> list[dict]:
    entries = []
    for _ in range(150):
        received_at = _random_timestamp(rng, [DAYS[2], LAST_DAYS[0], LAST_DAYS[1]])
        line = _random_log_line(rng, received_at)
        for _ in range(rng.choice([1, 1, 1, 3])):
            arrival_time = received_at + abs(_random_delay(rng))
            entries.append(
                make_source_entry(len(entries), line, arrival_time, rng.choice(SOURCES))
            )
    return entries


def _generate_topic_messages(rng: Random, entries: list[dict]) -> list[dict]:
    events = [(b"\xff{}", LAST_DAYS[0]), (b'{"a":"\xed\xa0\x80"}', LAST_DAYS[0])]
    for _ in range(700):
        publish_time = _random_timestamp(rng, LAST_DAYS)
        events.append((_random_log_line(rng, publish_time), publish_time))
    for entry in rng.choices(entries, k=len(entries)):
        events.append((entry["line"], entry["received_at"] + _random_delay(rng)))
    rng.shuffle(events)
    messages = [message(message_id, *event) for message_id, event in enumerate(events)]
    return messages + rng.choices(messages, k=100)


def _generate_app_records(rng: Random) -> list[dict]:
    return [
        {
            "record_id": record_id,
            "logged_at": rng.choice(
                [_random_timestamp(rng, [DAYS[0], LAST_DAYS[0]]), None]
            ),
            "log_level": rng.choice(SEVERITIES),
            "message": rng.choice(TEXTS),
            "project_id": rng.choice(PROJECTS),
            "component": rng.choice(["a/b\\", None]),
            "trace_hex": rng.choice(["0f", "", None]),
            "span_hex": rng.choice(SPANS),
        }
        for record_id in range(80)
    ]


def _generate_metric_points(rng: Random) -> list[dict]:
    timestamps = (
        _random_timestamp(rng, DAYS[3:] + LAST_DAYS, minutes=10) for _ in range(2000)
    )
    return [
        {
            "resource_id": rng.choice([1, 1, 2, -(2**62) - 1]),
            "project_id": rng.choice(PROJECTS),
            "resource_type": rng.choice(["pubsub_topic"] * 5 + ["k8s_container"]),
            "metric": rng.choice(
                ["error_ratio", "error_ratio", "cpu_load", "CPU_LOAD"]
            ),
            "sampled_at": sampled_at,
            "reading": rng.choice(READINGS),
            "received_at": sampled_at + _random_delay(rng),
        }
        for sampled_at in timestamps
    ]


def _generate_outage_reports(rng: Random) -> list[dict]:
    durations = [0, -10, 10, 60, 300, 300, 7200, 40 * 86400]
    start_times = (_random_timestamp(rng, DAYS + LAST_DAYS) for _ in range(40))
    return [
        {
            "outage_id": outage_id,
            "project_id": rng.choice(PROJECTS[:-1]),
            "started_at": start,
            "ended_at": rng.choice(
                [*(start + timedelta(seconds=s) for s in durations), None]
            ),
        }
        for outage_id, start in enumerate(start_times)
    ]


def _generate_reference_tables(rng: Random) -> dict[str, list[tuple]]:
    type_lists = [None, [], [None], ["gcs_bucket", None, "gcs_bucket"], ["", "unknown"]]
    levels = [None, None, "info", "ERROR", "VERBOSE", ""]
    return {
        "source_projects": [
            ("ostrel-checkout-prod", "production", "cc-1", None, 7),
            ("shop", None, None, None, 0),
            ("", "", "unassigned", None, 1),
            ("unknown", "production", "cc-1", None, 91),
            ("silent", "development", "cc-2", None, None),
        ],
        "log_sinks": [
            (
                sink_id,
                *(
                    rng.choice(values)
                    for values in (SOURCES, SOURCES, levels, type_lists)
                ),
            )
            for sink_id in range(50)
        ],
        "alert_conditions": [
            (1, "errors", "pubsub_topic", "error_ratio", 0.1, 300),
            (2, "errors", None, "error_ratio", 0.1, 61),
            (3, "errors", None, "cpu_load", 0.5, 0),
            (4, "odd one", None, "cpu_load", -5.0, -60),
            (5, "never", None, "cpu_load", 0.0, 2**31 - 1),
        ],
        "dataset_tables": [
            (name, DAYS[2] + timedelta(microseconds=offset_us), partitioned)
            for name, offset_us, partitioned in [
                ("a", 0, False),
                ("A", 1, False),
                ("x.`y", -1, True),
            ]
        ],
    }
