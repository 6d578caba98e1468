"""Joins between a large, skewed fact table and a lookup table of unknown size."""

from __future__ import annotations

import operator
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    from_json,
    lit,
    log2,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from logweir.functions.text import utf8_bytes
from logweir.functions.times import HOUR, slot
from logweir.operators.columns import isin_hashes
from logweir.operators.sketches import frequent_hashes
from logweir.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 * 2**20

# A key is hot if it accounts for at least 1 / HOT_KEY_ONE_IN of the rows.
HOT_KEY_ONE_IN = 1000

# Intervals use bins of 1, 16, 256, ... hours; open-ended ones get an end beyond any timestamp.
_CELL_BITS = 4
_LAST_HOUR = 2**32


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if the estimated size of ``lookup`` allows, otherwise a salted join."""
    lookup, metrics = materialize_with_metrics(
        lookup, size=F.sum(_estimate_row_bytes(lookup))
    )
    if (metrics["size"] or 0) <= max_broadcast_bytes:
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with hot keys salted to spread their fact rows across shuffle partitions.

    One pass detects the hot keys, and only their lookup rows are replicated. The salt comes from
    the input partition ID: unlike a hash it separates identical rows, and unlike a random number
    it is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how!r} join would return replicated lookup rows")
    key_casts = {name: col(name).cast(facts.schema[name].dataType) for name in on}
    hash_col, salt_col = (f"{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "salt"))
    facts = facts.withColumn(hash_col, xxhash64(*on))
    lookup = lookup.withColumns(key_casts).withColumn(hash_col, xxhash64(*on))
    hot_keys, _ = frequent_hashes(facts, hash_col, HOT_KEY_ONE_IN)
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(isin_hashes(hash_col, hot_keys), num_partitions).otherwise(1)
    salted_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    ).drop(hash_col)
    salted_facts = facts.withColumn(salt_col, spark_partition_id() % num_salts).drop(
        hash_col
    )
    return salted_facts.join(salted_lookup, [*on, salt_col], how).drop(salt_col)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's join key columns."""
    right_keys = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_totals(
    summary: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates via a join, since a window would put a whole group in one task."""
    group_totals = summary.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return null_safe_join(summary, group_totals, keys)


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    time_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to the intervals with the same key where ``start <= time_col < end``.

    A null ``end`` means open-ended. Intervals are first matched to the hours in which their key has
    points, each via at most two bins sized to its length. Points are then equi-joined on key and
    hour, so each is compared only with the intervals that overlap its hour.
    """
    first_hour = slot(start, HOUR)
    last_hour = coalesce(slot(end, HOUR), lit(_LAST_HOUR))
    hour_col = "_hour"
    bin_width = F.pow(
        2**_CELL_BITS, ceil(log2(last_hour - first_hour + 1) / _CELL_BITS)
    ).cast("long")
    has_duration = col(end).isNull() | (col(end) > col(start))
    sized_intervals, metrics = materialize_with_metrics(
        intervals.filter(has_duration).withColumn("_width", bin_width),
        widths=to_json(collect_set("_width")),
    )

    def bin_index(hour: Column) -> Column:
        return floor(hour / col("_width"))

    probes = points.withColumn(hour_col, slot(time_col, HOUR))
    bin_widths = explode(from_json(lit(metrics["widths"]), "array<bigint>"))
    point_hours = (
        probes.select(*on, hour_col).distinct().withColumn("_width", bin_widths)
    )
    intervals_by_hour = (
        sized_intervals.withColumn(
            "_cell", explode(sequence(bin_index(first_hour), bin_index(last_hour)))
        )
        .join(
            point_hours.withColumn("_cell", bin_index(col(hour_col))),
            [*on, "_width", "_cell"],
        )
        .filter(col(hour_col).between(first_hour, last_hour))
        .drop("_width", "_cell")
    )
    in_interval = (col(start) <= col(time_col)) & (
        col(end).isNull() | (col(time_col) < col(end))
    )
    return (
        lookup_join(probes, intervals_by_hour, [*on, hour_col])
        .filter(in_interval)
        .drop(hour_col)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size as 16 bytes per column plus its variable-length data."""
    sizes = [lit(16 * len(df.columns)).cast("long")]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(utf8_bytes(field.name))
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(utf8_bytes(to_json(field.name)))
    return reduce(operator.add, sizes)
