"""Tests for the parsing rules. All payloads, including the malformed ones, are synthetic."""

import json
import os
import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, raise_error, when

from logweir.collection.audit import profile_envelopes
from logweir.collection.parse import count_parse_results, enrich, parse, filter_storable
from logweir.collection.second_parse import second_parse
from logweir.functions import strict_json
from logweir.functions.records import shard_of
from logweir.sources.tables import read_table
from tests.builders import ORIGIN, make_payload, make_df, message, get_physical_plan
from tests.compare import collect_dicts, collect_sorted_tuples

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)

DEFAULTS = {
    "timestamp": NEW_YEAR,
    "severity": "INFO",
    "message": "",
    "resource_type": "unknown",
    "project_id": "unknown",
    "trace_id": None,
    "span_id": None,
    "labels": "{}",
    "resource_name": "",
    "source_location": "{}",
    "reject_reason": None,
}

# TS is a placeholder for a valid timestamp. Values are the fields that differ from the defaults.
ACCEPTED_CASES = {
    "{TS}": {},
    " \n{TS}\t\r\n": {},
    '{TS,"severity":null}': {"severity": None},
    '{TS,"severity":"warn"}': {"severity": "warn"},
    '{TS,"severity":500}': {"severity": "500"},
    '{TS,"Severity":"ERROR"}': {},
    '{TS,"severity":"DEBUG","severity":"ERROR"}': {"severity": "ERROR"},
    '{TS,"textPayload":"a","message":"b"}': {"message": "a"},
    '{TS,"message":"b"}': {"message": "b"},
    '{TS,"textPayload":"","message":"b"}': {},
    '{TS,"textPayload":null,"message":"b"}': {"message": None},
    '{TS,"message":[true, {"b": null, "a": 1}]}': {
        "message": '[true,{"a":1,"b":null}]'
    },
    '{TS,"jsonPayload":{"message":"x"}}': {},
    '{TS,"resource":{"labels":{"container_name":"api"}}}': {"resource_name": "api"},
    '{TS,"resource":{"labels":{"project_id":null}}}': {"project_id": None},
    '{TS,"resource":7,"resource":{}}': {},
    '{TS,"labels":{"z":"\\u00fc","a":{"n":2}}}': {"labels": '{"a":{"n":2},"z":"ü"}'},
    '{TS,"labels":null,"sourceLocation":"here"}': {
        "labels": None,
        "source_location": '"here"',
    },
    '{TS,"trace":"projects/p/traces/0f","spanId":12}': {
        "trace_id": "projects/p/traces/0f",
        "span_id": "12",
    },
    '{"timestamp":"2024-01-01T10:00:00+10:00"}': {},
    '{"timestamp":"2024-01-01 00:00:00"}': {},
    '{"timestamp":"2024-01-01T00:00:00.000000999999999999Z"}': {},
}

REJECTED_CASES = {
    "bad_timestamp": [
        "{}",
        '{"timestamp":1704067200}',
        '{"timestamp":"12:30"}',
        '{"timestamp":"2024-01-01"}',
        '{"timestamp":"2024-02-30T00:00:00Z"}',
        '{"timestamp":"2024-01-01T24:00:00Z"}',
        '{"timestamp":"2024-01-01T00:00:00Z\\n"}',
    ],
    "bad_json": [
        "",
        "test log",
        "{TS",
        "{TS,}",
        "{TS} junk",
        "{TS}] junk",
        "{TS},{TS}",
        '{TS,"a":NaN}',
        "{'severity':'INFO'}",
    ],
    "not_object": ["[{TS}]", "null", "42", '"{}"'],
    "bad_resource": [
        '{TS,"resource":null}',
        '{"resource":"x"}',
        '{TS,"resource":{"labels":[]}}',
    ],
    "bad_utf8": [b"\xff", b'{"message":"\xc0\xaf"}'],
}

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**63), 2**63 - 1) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)

JSON_LIKE_TEXTS = st.lists(st.sampled_from([*'[]{},: 01-"', '"k"'])).map("".join)


def make_messages_df(spark, payloads):
    return make_df(
        spark, "topic_messages", [message(*pair) for pair in enumerate(payloads)]
    )


def parse_payloads(spark, payloads) -> list[dict]:
    return collect_dicts(parse(make_messages_df(spark, payloads)).orderBy("message_id"))


def dated(payload):
    timestamp_field = '"timestamp":"2024-01-01T00:00:00Z"'
    return (
        payload.replace("TS", timestamp_field) if isinstance(payload, str) else payload
    )


def test_fields_and_defaults(spark):
    for (payload, overrides), row in zip(
        ACCEPTED_CASES.items(), parse_payloads(spark, map(dated, ACCEPTED_CASES))
    ):
        assert {name: row[name] for name in DEFAULTS} == DEFAULTS | overrides, payload


@pytest.mark.parametrize("reason", REJECTED_CASES)
def test_reject_reasons(spark, reason):
    for row in parse_payloads(spark, map(dated, REJECTED_CASES[reason])):
        assert row["reject_reason"] == reason, row["value"]
        assert row["well_formed"] == (reason == "bad_timestamp")


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(st.lists(JSON_VALUES, min_size=20, max_size=20))
def test_labels_round_trip_any_json_value(spark, values):
    rows = parse_payloads(spark, [make_payload(labels=value) for value in values])
    assert [json.loads(row["labels"] or "null") for row in rows] == values


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.binary() | JSON_VALUES.map(json.dumps), min_size=20, max_size=20))
def test_counts_arbitrary_payloads_without_failing(spark, payloads):
    totals = count_parse_results(parse(make_messages_df(spark, payloads))).first()
    assert totals.valid_logs + totals.parse_errors == totals.input_rows == len(payloads)


def test_enrich_truncates_by_code_point_and_adds_ingestion_metadata(spark):
    texts = ["😀" * 1000, "😀" * 1001, None]
    entries_df = parse(
        make_messages_df(spark, [make_payload(textPayload=text) for text in texts])
    )
    rows = collect_dicts(enrich(entries_df, now=lit(ORIGIN)).orderBy("message_id"))
    assert [row["message"] for row in rows] == [
        texts[0],
        texts[0] + "...[TRUNCATED]",
        None,
    ]
    assert {(row["ingestion_time"], row["pipeline_version"]) for row in rows} == {
        (ORIGIN, "1.0.0")
    }


def test_text_that_looks_like_an_encoding_survives(spark):
    texts = ["\x7f41", "100% ü + %7F", "\\u00fc", "\\ü", '\\\\"😀\n', "~\x80", "\uffff"]
    labels = dict.fromkeys(["😀", *texts], "ü")
    escaped = [make_payload(textPayload=text, labels=labels) for text in texts]
    unescaped = [
        json.dumps(json.loads(payload), ensure_ascii=False) for payload in escaped
    ]
    rows = parse_payloads(spark, escaped + unescaped)
    assert [row["message"] for row in rows] == texts + texts
    expected_labels = json.dumps(
        labels, ensure_ascii=False, sort_keys=True, separators=(",", ":")
    )
    assert {row["labels"] for row in rows} == {expected_labels}


def test_preserves_text_when_jvm_uses_c_locale():
    node_id = f"{__file__}::{test_text_that_looks_like_an_encoding_survives.__name__}"
    command = [sys.executable, "-m", "pytest", "-q", node_id]
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        command,
        cwd=repo_root,
        env=os.environ | {"LC_ALL": "C"},
        check=True,
        timeout=300,
    )


def test_accepts_struct_envelope(spark):
    df = spark.sql("SELECT named_struct('severity', 'ERROR', 'trace', 7) AS value")
    assert collect_sorted_tuples(parse(df).select("severity", "trace_id")) == [
        ("ERROR", "7")
    ]


def test_shard_assignment_is_deterministic(spark):
    expected = [(None, 2), ("", 2), ("proj-1", 4), ("proj-2", 3), ("unknown", 1)]
    projects_df = make_df(spark, "project_id string", expected)
    assert (
        collect_sorted_tuples(projects_df.withColumn("shard", shard_of())) == expected
    )


def test_payload_is_parsed_once_in_jvm(spark, sample):
    entries_df = filter_storable(
        parse(read_table(spark, sample.folder, "topic_messages"))
    )
    plan = get_physical_plan(
        enrich(entries_df.filter("severity = 'ERROR' AND project_id <> ''"))
    )
    assert plan.count("parseJson(concat([") == 1
    # The other two calls sort the keys of the two JSON columns, for the rare rows that need it.
    assert plan.count("parseJson") == 3


def test_ordinary_payloads_skip_python_fallback(spark, monkeypatch):
    def fail_on_fallback(text):
        return second_parse(when(text.isNotNull(), raise_error(text)).otherwise(text))

    monkeypatch.setattr("logweir.collection.parse.second_parse", fail_on_fallback)
    payloads = [
        *ACCEPTED_CASES,
        *(payload for group in REJECTED_CASES.values() for payload in group),
    ]
    assert parse_payloads(
        spark,
        [*map(dated, payloads), make_payload(textPayload="ü" * 50_000, trace="3e412")],
    )


def test_parses_valid_json_exceeding_jvm_parser_limits(spark):
    oversized = [
        f'{{"{"k" * 50_001}":1}}',
        "[" * 100_000 + "]" * 100_000,
        "7" * 1001,
        "1e400",
    ]
    oversized.append(f'"{"x" * 20_000_001}"')
    valid = [dated(f'{{TS,"labels":{labels}}}') for labels in oversized]
    invalid = {f"{valid[1]}]": "bad_json", oversized[1]: "not_object"}
    invalid |= {
        f'{{"resource":{oversized[2]}}}': "bad_resource",
        oversized[0]: "bad_timestamp",
    }
    rows = parse_payloads(spark, [*valid, *invalid])
    for labels, row in zip(oversized, rows):
        assert {name: row[name] for name in DEFAULTS} == DEFAULTS | {"labels": labels}
    assert [row["reject_reason"] for row in rows[len(valid) :]] == list(
        invalid.values()
    )


def test_fallback_parser_extracts_same_fields(spark):
    fallback_payloads = [
        dated(payload).replace("{", '{"huge":1e999,', 1) for payload in ACCEPTED_CASES
    ]
    for (payload, overrides), row in zip(
        ACCEPTED_CASES.items(), parse_payloads(spark, fallback_payloads)
    ):
        assert {name: row[name] for name in DEFAULTS} == DEFAULTS | overrides, payload


def test_object_message_keys_are_sorted_by_code_point(spark):
    (row,) = parse_payloads(spark, [make_payload(message={"😀": 1, "\uff01": 2})])
    assert row["message"] == '{"\uff01":2,"😀":1}'


@hypothesis_settings(max_examples=500, deadline=None, database=None)
@given(JSON_VALUES.map(json.dumps) | JSON_LIKE_TEXTS)
def test_strict_json_matches_stdlib_json(text):
    try:
        expected = json.loads(text)
    except ValueError:
        with pytest.raises(ValueError):
            strict_json.read(text)
    else:
        assert json.loads(strict_json.write(strict_json.read(text))) == expected


def test_profile_traverses_deeply_nested_objects(spark):
    payload = '{"k":' * 11 + "[{}]" + "}" * 11
    profile_df = profile_envelopes(make_messages_df(spark, [payload])).select(
        "path", "json_type"
    )
    paths = [".".join("k" * depth) for depth in range(1, 12)]
    assert collect_sorted_tuples(profile_df) == [
        *((path, "object") for path in paths[:-1]),
        (paths[-1], "array"),
    ]
