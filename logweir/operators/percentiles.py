"""Exact percentiles of groups that are too large to sort or collect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    floor,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from logweir.operators.joins import lookup_join
from logweir.scratch import materialize_with_metrics

# The initial log-scale buckets are 1% wide, so fewer than 9,000 cover all 64-bit integers.
BUCKETS_PER_LOG_UNIT = 100

# Number of sub-buckets that each refinement pass splits a bucket into.
BUCKETS_PER_SPLIT = 2**16


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percents: Mapping[str, int],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group, with a column for each of ``percents`` and ``counts``.

    Uses the nearest-rank method: percentile p is the integer ``value`` at rank ceil(p * n / 100)
    among the group's n non-null values, or null if there are none. ``counts`` are additive
    aggregates computed in the same pass.

    A histogram locates the bucket containing each target rank, and further passes refine only those
    buckets until one value remains, typically in two or three scans. Only histograms are shuffled,
    and their size per group is bounded regardless of the row count.
    """
    df = df.withColumns({"_group": struct(*keys), "_value": value})
    is_unresolved = col("low") < col("high")
    targets, metrics = materialize_with_metrics(
        _find_initial_buckets(df, percents, counts), targets=count_if(is_unresolved)
    )
    resolved = targets.filter(col("low").eqNullSafe(col("high")))
    while metrics["targets"]:
        targets, metrics = materialize_with_metrics(
            _refine_buckets(df, targets.filter(is_unresolved)),
            targets=count_if(is_unresolved),
        )
        resolved = resolved.unionByName(
            targets.filter(~is_unresolved), allowMissingColumns=True
        )
    percentile_aggs = [
        F.max(when(col("name") == name, col("low"))).alias(name) for name in percents
    ]
    return (
        resolved.groupBy("_group")
        .agg(*(F.max(name).alias(name) for name in counts), *percentile_aggs)
        .select("_group.*", *counts, *percents)
    )


def _find_initial_buckets(
    df: DataFrame, percents: Mapping[str, int], counts: Mapping[str, Column]
) -> DataFrame:
    magnitude = floor(log1p(F.abs(col("_value").cast("double"))) * BUCKETS_PER_LOG_UNIT)
    buckets = df.groupBy("_group", (signum("_value") * magnitude).alias("cell")).agg(
        *_bucket_aggregates(), *(count.alias(name) for name, count in counts.items())
    )
    group_window = Window.partitionBy("_group")
    percentile_specs = array(
        *(
            struct(lit(n).alias("name"), lit(p).alias("percent"))
            for n, p in percents.items()
        )
    )
    buckets = (
        buckets.withColumns({name: F.sum(name).over(group_window) for name in counts})
        .withColumn("n", F.sum("size").over(group_window))
        .select("*", inline(percentile_specs))
        .withColumn("position", expr("(percent * n + 99) div 100"))
    )
    return _select_target_buckets(buckets, *counts)


def _refine_buckets(df: DataFrame, targets: DataFrame) -> DataFrame:
    targets = targets.select("_group", "name", "position", "low", "high")
    candidates = lookup_join(df.select("_group", "_value"), targets, ["_group"]).filter(
        col("_value").between(col("low"), col("high"))
    )
    fraction = (col("_value") - col("low")) / (col("high") - col("low"))
    bucket = floor(fraction * BUCKETS_PER_SPLIT).alias("cell")
    return _select_target_buckets(
        candidates.groupBy("_group", "name", "position", bucket).agg(
            *_bucket_aggregates()
        )
    )


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("_value").alias("size"),
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
    ]


def _select_target_buckets(buckets: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the bucket containing each target rank, and make the rank relative to that bucket."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy("_group", "name").orderBy("cell")
    )
    position = col("inner_position")
    size = col("size")
    return (
        buckets.withColumn("inner_position", col("position") - (cumulative_size - size))
        .filter(position.between(1, size) | (col("position") == 0))
        .select(
            "_group",
            "name",
            position.alias("position"),
            when(position == size, col("high")).otherwise(col("low")).alias("low"),
            when(position == 1, col("low")).otherwise(col("high")).alias("high"),
            *passthrough_cols,
        )
    )
