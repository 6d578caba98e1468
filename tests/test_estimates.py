"""Sketch estimates and samples stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from logweir.analysis import labels, messages, traces
from logweir.operators import sketches
from logweir.plans import analysis
from logweir.sources.tables import read_table
from tests.compare import collect_dicts, collect_sorted_tuples


@pytest.fixture(autouse=True)
def several_branches(monkeypatch):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_BRANCH", 2)


def test_approx_distinct_traces_are_within_tolerance_for_every_period(spark, tables):
    exact_rows = tables.rows("""
        SELECT project_id, period, date_trunc(period, log_date)::DATE, count(*),
               count(DISTINCT trace_id) AS traces
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM logs WHERE trace_id <> '')
        GROUP BY ALL""")
    expected = {tuple(row.values())[:-1]: row["traces"] for row in exact_rows}
    actual = collect_sorted_tuples(
        analysis.approx_distinct_traces(spark, tables.folder)
    )
    assert len(actual) == len(expected)
    for *key, estimate in actual:
        assert abs(estimate - expected[tuple(key)]) <= max(
            1, 0.05 * expected[tuple(key)]
        )


def test_sketches_have_bounded_size_and_deduplicate_traces_across_days(spark):
    logs = spark.range(600_000).selectExpr(
        "'shop' AS project_id",
        "string(id % 200000) AS trace_id",
        "timestamp'2024-04-08' + make_dt_interval(int(id % 7)) AS timestamp",
    )
    daily_sketches = traces.build_daily_sketches(logs)
    assert daily_sketches.agg(F.max(length("sketch"))).first()[0] < 20_000
    weekly_row = (
        traces.estimate_distinct_traces(daily_sketches)
        .filter("period = 'week'")
        .first()
    )
    assert weekly_row.entries == 600_000 and abs(weekly_row.traces - 200_000) < 6_000


def test_estimate_is_invariant_to_duplicates_and_row_order(spark):
    logs = spark.range(0, 50_000, 1, 1).selectExpr(
        "'shop' AS project_id",
        "string(id) AS trace_id",
        "timestamp'2024-04-08' AS timestamp",
    )
    variants = [
        logs,
        logs.sortWithinPartitions("trace_id"),
        logs.union(logs).repartition(5),
    ]
    estimates = [
        traces.estimate_distinct_traces(traces.build_daily_sketches(df))
        for df in variants
    ]
    assert (
        len({row.traces for estimate in estimates for row in estimate.collect()}) == 1
    )


def test_latency_percentiles_are_within_rank_error(spark, tables):
    exact_rows = tables.rows("""
        SELECT project_id, component, list_sort(list(latency_ms::INT)) AS latencies
        FROM labelled WHERE regexp_full_match(latency_ms, '[0-9]{1,9}') GROUP BY ALL""")
    expected = {
        (row["project_id"], row["component"]): row["latencies"] for row in exact_rows
    }
    for row in collect_dicts(analysis.approx_latency_percentiles(spark, tables.folder)):
        latencies = expected.pop((row["project_id"], row["component"]))
        assert (row["entries"], row["max_ms"]) == (len(latencies), latencies[-1])
        for percentile in (50, 95, 99):
            low, high = (
                (percentile / 100 + error) * len(latencies) for error in (-0.002, 0.002)
            )
            assert (
                row[f"p{percentile}_ms"]
                in latencies[max(math.floor(low) - 1, 0) : math.ceil(high)]
            )
    assert not expected


def test_latency_percentiles_are_accurate_across_partitions(spark):
    logs = spark.range(1, 200_001, 1, 16).selectExpr(
        "'shop' AS project_id", "to_json(map('latency_ms', string(id))) AS labels"
    )
    row = labels.latency_percentiles(logs).first()
    assert all(
        abs(row[f"p{percentile}_ms"] - 2000 * percentile) <= 400
        for percentile in (50, 95, 99)
    )


def test_finds_frequent_message_in_high_cardinality_data(spark):
    message_expr = (
        "if(id % 1000 = 0, '', if(id % 1000 = 1 AND id > 1, 'one short', string(id)))"
    )
    logs = spark.range(0, 300_000, 1, 12).selectExpr(f"{message_expr} AS message")
    assert collect_sorted_tuples(messages.frequent_messages(logs)) == [
        ("", 300, 300_000)
    ]


def test_sampling_keeps_all_failed_and_ten_percent_of_healthy_traces_intact(
    spark, tables, folder
):
    logs = read_table(spark, tables.folder, "stored_logs")
    decisions = collect_sorted_tuples(traces.sample(logs, f"{folder}/rows"))
    expected_sql = "SELECT trace_id, count(*), bool_or(is_error) FROM logs WHERE trace_id <> '' GROUP BY 1"
    assert [row[:3] for row in decisions] == sorted(
        tuple(r.values()) for r in tables.rows(expected_sql)
    )
    assert {row[2:] for row in decisions} <= {
        (True, True, 1),
        (False, True, 10),
        (False, False, 0),
    }
    healthy_sampled = [sampled for _, _, failed, sampled, _ in decisions if not failed]
    assert abs(sum(healthy_sampled) - len(healthy_sampled) / 10) <= 1 + 1.2 * math.sqrt(
        len(healthy_sampled)
    )
    assert (
        collect_sorted_tuples(analysis.trace_sampling(spark, tables.folder))
        == decisions
    )

    sampled_df = spark.read.parquet(f"{folder}/rows").fillna("", ["trace_id"])
    untraced_row = ("", 1, logs.count() - sum(row[1] for row in decisions))
    expected = [
        (trace_id, weight, entries)
        for trace_id, entries, _, sampled, weight in decisions
        if sampled
    ]
    assert collect_sorted_tuples(sampled_df.groupBy("trace_id", "weight").count()) == [
        untraced_row,
        *expected,
    ]
