"""Tree aggregation of mergeable sketches.

In a plain aggregation, one task merges a hot key's sketches from every input partition. With
hundreds of thousands of partitions, those sketches alone total tens of gigabytes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor, lit, spark_partition_id

PARTITIONS_PER_BRANCH = 512


def tree_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Aggregate by key in two stages.

    ``aggregates`` maps each output column name to a partial aggregate over the input rows and a
    final aggregate that merges the partial results stored under that name.
    """
    return (
        rows.withColumn("_branch", floor(spark_partition_id() / PARTITIONS_PER_BRANCH))
        .groupBy(*keys, "_branch")
        .agg(
            *(partial_agg.alias(name) for name, (partial_agg, _) in aggregates.items())
        )
        .groupBy(*keys)
        .agg(*(final_agg.alias(name) for name, (_, final_agg) in aggregates.items()))
    )


def frequent_hashes(rows: DataFrame, column: str, one_in: int) -> tuple[list[int], int]:
    """Return the hashes with a frequency of at least ``1 / one_in``, and the total row count.

    There are no false negatives. Slightly rarer hashes may be included, since the frequent-items
    sketch overestimates by less than half the threshold, but at most ``2 * one_in`` are returned.
    """
    max_items_tracked = 10 * one_in
    sketch_aggs = (
        expr(f"approx_top_k_accumulate({column}, {max_items_tracked})"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(top, {max_items_tracked}), {2 * one_in})"
        ),
    )
    # Group by a constant key so that empty input yields no rows; a global merge would fail on it.
    keyed = rows.select(column, lit(0).alias("_all"))
    aggregates = {"top": sketch_aggs, "total": (count("*"), F.sum("total"))}
    result = tree_aggregate(keyed, ["_all"], aggregates).collect()
    if not result:
        return [], 0
    _, top_items, total = result[0]
    return [value for value, estimate in top_items if estimate * one_in >= total], total
