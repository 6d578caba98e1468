"""Compare the skew-safe operators with their naive reference implementations."""

import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    floor,
    last,
    lit,
    spark_partition_id,
)

from logweir.operators.joins import interval_join, lookup_join, salted_join
from logweir.operators.percentiles import exact_percentiles
from logweir.operators.sequences import (
    with_time_blocks,
    merge_runs,
    with_previous_value,
    with_rolling_aggregates,
)
from tests.builders import at, make_df, get_physical_plan
from tests.compare import collect_sorted_tuples

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def series(spark):
    """Sparse integer positions on both sides of zero, for three keys."""
    rng = Random(7)
    rows = [
        (key, position, rng.choice([None, None, None, position]))
        for key in ("a", "b", None)
        for position in range(-60, 60)
        if rng.random() < 0.6
    ]
    return make_df(spark, "key string, position bigint, value bigint", rows)


@pytest.mark.parametrize("span", [1, 4, 25])
def test_rolling_aggregates_cross_block_boundaries(series, span):
    window = Window.partitionBy("key").orderBy("position").rangeBetween(1 - span, 0)
    measures = {"sum": (F.sum("value"), span)}
    actual = with_rolling_aggregates(
        series, ["key"], "position", measures, block_size=7
    )
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        series.withColumn("sum", F.sum("value").over(window))
    )


@pytest.mark.parametrize("direction", [asc, desc])
def test_previous_value_carries_across_all_null_blocks(series, direction):
    order = direction("position")
    window = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block = floor(col("position") / 4)
    actual = with_previous_value(series, ["key"], [order], block, "value", "before")
    expected = series.withColumn("before", last("value", True).over(window))
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("block_size", [1, 5, 17, 1000])
def test_merge_runs_is_independent_of_block_size(series, block_size):
    expected = []
    for key, position, _ in collect_sorted_tuples(series):
        if expected and expected[-1][0] == key and position <= expected[-1][2] + 2:
            expected[-1] = (key, expected[-1][1], position, expected[-1][3] + 1)
        else:
            expected.append((key, position, position, 1))
    segments = series.selectExpr(
        "key", "position AS first", "position AS last", "1 AS size"
    )
    size_filter = col("size") >= 4
    runs = merge_runs(
        segments, ["key"], col("last") + 2, {"size": F.sum}, size_filter, block_size
    )
    assert collect_sorted_tuples(runs) == [run for run in expected if run[3] >= 4]


def test_percentiles_are_exact_for_any_distribution(spark):
    rng = Random(3)
    groups = {
        None: [None, None],
        "clustered": [2**62 + rng.randrange(10**12) for _ in range(3000)]
        + [2**62 + 2**50],
        "equal": [5] * 100 + [None],
        "extreme": [-(2**63), -1, 0, 1, 2**63 - 1],
        "wide": [int(rng.lognormvariate(12, 4)) - 10**4 for _ in range(3000)],
    }
    percents = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}

    def compute_expected(values):
        sorted_values = sorted(value for value in values if value is not None)
        ranks = (
            math.ceil(percent * len(sorted_values) / 100)
            for percent in percents.values()
        )
        return [sorted_values[rank - 1] if sorted_values else None for rank in ranks]

    df = make_df(
        spark, "key string, value bigint", [(k, v) for k in groups for v in groups[k]]
    )
    actual = exact_percentiles(
        df, ["key"], col("value"), percents, {"rows": count("*")}
    )
    assert collect_sorted_tuples(actual) == [
        (key, len(groups[key]), *compute_expected(groups[key])) for key in groups
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_broadcasts_only_below_size_limit(spark, settings, how):
    settings(NO_BROADCAST)
    facts = spark.range(0, 300, 1, 6).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 7) AS key", "id"
    )
    tags = [(0, ["a"]), (0, []), (4, None), (None, [])]
    lookup = make_df(spark, "key int, tags array<string>", tags)
    broadcast_df, shuffled_df = (
        lookup_join(facts, lookup, ["key"], how, limit) for limit in (1000, 100)
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert (
        collect_sorted_tuples(broadcast_df)
        == collect_sorted_tuples(shuffled_df)
        == collect_sorted_tuples(facts.join(lookup, "key", how))
    )


def test_salted_join_spreads_identical_rows_across_partitions(spark, settings):
    settings(NO_BROADCAST | {"spark.sql.shuffle.partitions": "32"})
    facts = spark.range(0, 30_000, 1, 32).selectExpr("if(id % 3 = 0, 0, id) AS key")
    joined = salted_join(facts, spark.range(30_000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3_000


def test_interval_join_includes_start_and_excludes_end(spark):
    interval_rows = [
        ("hours", at(minutes=50), at(hours=3)),
        ("months", at(days=-90), at(minutes=50)),
        ("endless", at(hours=3), None),
        ("backwards", at(hours=3), at()),
    ]
    intervals = make_df(
        spark, "name string, start timestamp, end timestamp", interval_rows
    )
    points = make_df(
        spark, "at timestamp", [(at(minutes=n),) for n in (49, 50, 179, 180, 10**6)]
    )
    keyed_dfs = (df.withColumn("key", lit(1)) for df in (points, intervals))
    joined = interval_join(*keyed_dfs, ["key"], "at", "start", "end")
    names = [name for _, name in collect_sorted_tuples(joined.select("at", "name"))]
    assert names == ["months", "hours", "hours", "endless", "endless"]


def test_hot_key_is_split_into_small_time_ordered_blocks(spark):
    hot_key_rows = [("flood", at(milliseconds=10 * step)) for step in range(1500)]
    sparse_rows = [("calm", at(seconds=second)) for second in (0, 9, 10)]
    df = make_df(spark, "key string, instant timestamp", hot_key_rows + sparse_rows)
    actual = with_time_blocks(df, ["key"], "instant", block_rows=50)
    blocks = [(key, block) for key, _, block in collect_sorted_tuples(actual)]
    assert blocks == sorted(blocks)
    assert (
        list(map(blocks.count, dict.fromkeys(blocks))) == [2, 1] + [50] * 20 + [100] * 5
    )
