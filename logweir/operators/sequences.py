"""Window operations over long series that avoid sorting a whole series in one task.

Each operator partitions a series into time blocks, processes them independently, and exchanges
only boundary rows between blocks. The results match those of a single window over the series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    lag,
    last,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    unix_micros,
    when,
)

from logweir.functions.times import MICROS, slot
from logweir.operators.joins import lookup_join

# Positions per block: one day at minute granularity.
BLOCK_SIZE = 1440

Combiners = Mapping[str, Callable[[str], Column]]


def with_rolling_aggregates(
    series: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, tuple[Column, int]],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add aggregates over a trailing window that ends at each row's position.

    ``aggregates`` maps each output column to an aggregate and a window length in positions, counting
    empty ones. Rows near the end of a block are replicated into the next block as lookback context.
    """
    max_span = max(span for _, span in aggregates.values())
    block_size = max(block_size, max_span)
    own_block = floor(col(position_col) / block_size)
    last_block = floor((col(position_col) + max_span - 1) / block_size)
    window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    columns = {
        name: aggregate.over(window.rangeBetween(1 - span, Window.currentRow))
        for name, (aggregate, span) in aggregates.items()
    }
    return (
        series.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumns(columns)
        .filter(col("_block") == own_block)
        .drop("_block")
    )


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    reach: Column,
    combine: Combiners | None = None,
    keep: Column | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Merge each key's adjacent intervals into runs (gaps and islands).

    Intervals span the integer positions ``first`` to ``last`` and must not nest. ``reach``,
    evaluated on an interval or a run, is the latest position at which the next interval can start
    and still be merged; null ends the run. ``combine`` maps the other columns to aggregates that
    can be reapplied to partial results, such as ``F.sum``. Only runs matching ``keep`` are returned.
    """
    combine = {"first": F.min, "last": F.max, **(combine or {})}
    keep = lit(True) if keep is None else keep
    window = Window.partitionBy(*keys, "_block").orderBy("first", "last")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def merge_within_blocks(df: DataFrame, combiners: Combiners) -> DataFrame:
        continues_run = coalesce(col("first") <= lag(reach).over(window), lit(False))
        return (
            df.withColumn("_starts", ~continues_run)
            .withColumn("_run", count_if("_starts").over(cumulative_window))
            .groupBy(*keys, "_block", "_run")
            .agg(
                *(aggregate(name).alias(name) for name, aggregate in combiners.items())
            )
        )

    is_boundary = (
        lag("first").over(window).isNull() | lead("first").over(window).isNull()
    )
    with_blocks = intervals.withColumn("_block", floor(col("first") / block_size))
    runs = merge_within_blocks(
        with_blocks.withColumn("_edge", is_boundary), {**combine, "_edge": bool_or}
    )
    # Only a block's first and last runs can cross a boundary, so merge them in a shared null block.
    regrouped_runs = runs.filter(col("_edge") | keep).withColumn(
        "_block", when(~col("_edge"), col("_block"))
    )
    return (
        merge_within_blocks(regrouped_runs, combine)
        .filter(keep)
        .select(*keys, *combine)
    )


def with_time_blocks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    period_s: int = 10,
    block_rows: int = 10_000,
) -> DataFrame:
    """Add a ``block`` column that splits each non-null key into time ranges of at most ``period_s``.

    Periods with more than ``block_rows`` rows are subdivided evenly, one range per ``block_rows``.
    """
    with_periods = df.withColumn("_period", slot(time_col, period_s))
    period_micros = period_s * MICROS
    period_counts = with_periods.groupBy(*keys, "_period").agg(
        count("*").alias("_rows")
    )
    hot_periods = period_counts.filter(col("_rows") > block_rows)
    with_counts = lookup_join(with_periods, hot_periods, [*keys, "_period"], "left")
    width = coalesce(
        ceil(period_micros * block_rows / col("_rows")), lit(period_micros)
    )
    micros = unix_micros(time_col)
    return with_counts.select(
        *df.columns, (micros - pmod(micros, period_micros) % width).alias("block")
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` from preceding rows of the same key.

    ``block`` must partition ``order_by`` into contiguous ranges. The first row of each block looks
    up the last value from earlier blocks, which is then propagated to the rest of the block.
    """

    def previous_non_null(column: str, partition_col: str) -> Column:
        window = Window.partitionBy(*keys, partition_col).orderBy(*order_by)
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.withColumn("_block", block)
        .withColumns(
            {
                name: previous_non_null(value, "_block"),
                "_ends_on": last(value, True).over(full_block_window),
                "_scope": when(row_number().over(block_window) > 1, col("_block")),
            }
        )
        .withColumn(
            "_fetched",
            when(col("_scope").isNull(), previous_non_null("_ends_on", "_scope")),
        )
        .withColumn(
            name, coalesce(name, first("_fetched", True).over(full_block_window))
        )
        .drop("_block", "_ends_on", "_scope", "_fetched")
    )
