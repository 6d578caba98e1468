"""Log volume, shard utilisation and chargeback reports.

Rows are pre-aggregated by project, so shard hashing and project registry lookups run once per
project and period instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    grouping_id,
    lit,
    struct,
    trunc,
    try_divide,
)

from logweir.functions.records import SHARDS, record_bytes, shard_of, shard_table_name
from logweir.functions.severity import severity_level
from logweir.functions.text import utf8_bytes
from logweir.functions.times import MINUTE, period_start, utc_day
from logweir.operators.joins import with_group_totals

# Platform sizing assumptions: 5 TB/day across all shards, and 560 USD for 30 days at 1 TB/day.
DAILY_CAPACITY_BYTES = 5e12
MONTHLY_USD = 560
MONTHLY_BYTES = 30e12


def shard_assignment(logs: DataFrame, num_shards: int = SHARDS) -> DataFrame:
    """Return each project's shard table and its share of that shard's rows."""
    project_counts = (
        logs.groupBy("project_id")
        .agg(count("*").alias("entries"))
        .withColumn("shard", shard_of(shards=num_shards))
    )
    return with_group_totals(
        project_counts, ["shard"], in_shard=F.sum("entries")
    ).select(
        "project_id",
        "shard",
        shard_table_name(col("shard")).alias("table_name"),
        "entries",
        (col("entries") / col("in_shard")).alias("shard_share"),
    )


def shard_capacity(
    logs: DataFrame,
    num_shards: int = SHARDS,
    daily_capacity_bytes: float = DAILY_CAPACITY_BYTES,
) -> DataFrame:
    """Compute each shard's daily write volume, peak minute and capacity utilisation."""
    written_at = coalesce("ingestion_time", "timestamp")
    sum_exprs = [F.sum("entries").alias("entries"), F.sum("bytes").alias("bytes")]
    peak = F.min(struct((-col("bytes")).alias("negated"), "minute"))
    return (
        logs.groupBy("project_id", period_start(written_at, MINUTE).alias("minute"))
        .agg(count("*").alias("entries"), F.sum(record_bytes()).alias("bytes"))
        .groupBy(shard_of(shards=num_shards).alias("shard"), "minute")
        .agg(*sum_exprs)
        .groupBy("shard", utc_day("minute").alias("write_date"))
        .agg(
            *sum_exprs,
            peak["minute"].alias("peak_minute"),
            F.max("bytes").alias("peak_bytes"),
        )
        .withColumn("utilisation", col("bytes") / (daily_capacity_bytes / num_shards))
    )


def chargeback(
    logs: DataFrame, projects: DataFrame, price_usd: float = MONTHLY_USD
) -> DataFrame:
    """Compute monthly volume and cost per cost centre, at ``price_usd`` per 30 TB.

    Usage without a cost centre is attributed to 'unassigned'.
    """
    usage = (
        logs.groupBy("project_id", trunc(utc_day(), "month").alias("month_start"))
        .agg(count("*").alias("entries"), F.sum(record_bytes()).alias("bytes"))
        .join(projects, "project_id", "left")
        .groupBy(
            "month_start",
            coalesce("cost_center", lit("unassigned")).alias("cost_center"),
        )
        .agg(
            count("project_id").alias("projects"),
            F.sum("entries").alias("entries"),
            F.sum("bytes").alias("bytes"),
        )
    )
    # Each window partition has only one row per cost centre, regardless of log volume.
    monthly_total = F.sum("bytes").over(Window.partitionBy("month_start"))
    cost = col("bytes") * float(price_usd) / MONTHLY_BYTES
    return usage.withColumns(
        {"cost_usd": cost, "share": try_divide("bytes", monthly_total)}
    )


def breakdown(logs: DataFrame, projects: DataFrame) -> DataFrame:
    """Aggregate volume by environment, resource type and severity level, with all subtotals.

    ``totalled`` is the grouping id bitmask: these dimensions contribute 4, 2 and 1 respectively
    when rolled up, in which case their null value means 'all'.
    """
    dimensions = ["environment", "resource_type", "level"]
    level = coalesce(severity_level(), lit("OTHER")).alias("level")
    return (
        logs.groupBy("project_id", "resource_type", level)
        .agg(
            count("*").alias("entries"),
            F.sum(utf8_bytes("message")).alias("message_bytes"),
        )
        .join(projects, "project_id", "left")
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("totalled"),
            F.sum("entries").alias("entries"),
            countDistinct("project_id").alias("projects"),
            F.sum("message_bytes").alias("message_bytes"),
        )
        .select("totalled", *dimensions, "entries", "projects", "message_bytes")
    )
