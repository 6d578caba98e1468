"""Trace analysis: reconstruct requests from log entries that share a trace id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    lit,
    pmod,
    struct,
    trunc,
    when,
    xxhash64,
)

from logweir.functions.severity import is_error
from logweir.functions.text import non_empty
from logweir.functions.times import MICROS, micros_between, utc_day
from logweir.operators.columns import with_labels
from logweir.operators.graphs import connected_components, resolve_roots
from logweir.operators.joins import lookup_join
from logweir.operators.sketches import tree_aggregate
from logweir.scratch import materialize

# 2^14 registers: a sketch takes at most 16 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14


def filter_traced_logs(logs: DataFrame) -> DataFrame:
    """Return rows whose trace id is neither null nor empty."""
    return logs.filter(col("trace_id") != "")


def summarize_traces(logs: DataFrame) -> DataFrame:
    """Summarize each trace's counts, duration, and the time and project of its first error.

    The first aggregation uses grouping sets to count by span and by project, which spreads a skewed
    trace over many tasks. The second merges those partial aggregates.
    """
    span_keys = ["trace_id", "span_id"]
    project_keys = ["trace_id", "project_id"]
    partial_aggs = (
        filter_traced_logs(logs)
        .groupingSets([span_keys, project_keys], "trace_id", "span_id", "project_id")
        .agg(
            (grouping("span_id") == 1).alias("of_project"),
            count("*").alias("entries"),
            count_if(is_error()).alias("errors"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.min(when(is_error(), col("timestamp"))).alias("failed_at"),
        )
    )
    is_project_row = col("of_project")
    failure = struct("failed_at", isnull("project_id").alias("unnamed"), "project_id")
    first_failure = F.min(when(is_project_row & col("failed_at").isNotNull(), failure))
    return partial_aggs.groupBy("trace_id").agg(
        F.sum(when(is_project_row, col("entries"))).alias("entries"),
        F.sum(when(is_project_row, col("errors"))).alias("errors"),
        count("span_id").alias("spans"),
        count("project_id").alias("projects"),
        F.min("first").alias("started_at"),
        micros_between(F.min("first"), F.max("last")).alias("duration_us"),
        first_failure["failed_at"].alias("first_error_at"),
        first_failure["project_id"].alias("failed_project"),
    )


def failure_context(logs: DataFrame, lookback_s: int = 60) -> DataFrame:
    """Return each failed trace's logs from ``lookback_s`` before its first error to that error."""
    traced = filter_traced_logs(logs)
    failures = (
        traced.filter(is_error())
        .groupBy("trace_id")
        .agg(F.min("timestamp").alias("failed_at"))
    )
    entries = traced.select(
        "trace_id", "timestamp", "project_id", "span_id", "severity", "message"
    )
    return (
        lookup_join(entries, failures, ["trace_id"])
        .select(
            *entries.columns,
            micros_between("timestamp", "failed_at").alias("before_us"),
        )
        .filter(col("before_us").between(0, lookback_s * MICROS))
    )


def resolve_span_trees(logs: DataFrame) -> DataFrame:
    """Resolve each span's root and depth, flagging missing ancestors and cycles."""
    spans = (
        with_labels(
            filter_traced_logs(logs).filter(col("span_id") != ""), "parent_span"
        )
        .groupBy(col("trace_id").alias("tree"), col("span_id").alias("node"))
        .agg(F.min("parent_span").alias("parent"))
    )
    return resolve_roots(spans).withColumnsRenamed(
        {
            "tree": "trace_id",
            "node": "span_id",
            "parent": "parent_span",
            "root": "root_span",
        }
    )


def families(logs: DataFrame) -> DataFrame:
    """Group traces into families: the connected components formed by ``caused_by`` labels.

    The graph algorithm runs only on linked traces; each unlinked trace is a singleton family.
    """
    trace_links = materialize(
        with_labels(filter_traced_logs(logs), "caused_by")
        .groupBy("trace_id", non_empty("caused_by").alias("caused_by"))
        .agg(count_if(is_error()).alias("errors"))
    )
    components = connected_components(
        trace_links.select("trace_id", "caused_by").toDF("src", "dst")
    )
    traces = materialize(
        trace_links.groupBy("trace_id")
        .agg(F.sum("errors").alias("errors"))
        .join(components.withColumnRenamed("node", "trace_id"), "trace_id", "full")
        .fillna(0, ["errors"])
    )
    is_singleton = col("component").isNull()
    singletons = traces.filter(is_singleton).select(
        "trace_id",
        col("trace_id").alias("family_id"),
        lit(1).cast("long").alias("family_traces"),
        col("errors").alias("family_errors"),
    )
    linked = traces.filter(~is_singleton)
    totals = linked.groupBy("component").agg(
        F.min("trace_id").alias("family_id"),
        count("*").alias("family_traces"),
        F.sum("errors").alias("family_errors"),
    )
    return singletons.union(
        lookup_join(linked, totals, ["component"]).select(*singletons.columns)
    )


def sample(logs: DataFrame, path: str, keep_one_in: int = 10) -> DataFrame:
    """Write all failed traces and one in ``keep_one_in`` successful traces to ``path``, in full.

    Rows without a trace id are also written. Each row gets a sampling ``weight`` for unbiased
    counts. Sampling hashes the trace id, so it is deterministic across runs. Returns the sampling
    decision for each trace.
    """
    is_sampled = pmod(xxhash64("trace_id"), lit(keep_one_in)) == 0
    weight = when(col("failed"), 1).when(is_sampled, keep_one_in).otherwise(0)
    traces = materialize(
        filter_traced_logs(logs)
        .groupBy("trace_id")
        .agg(count("*").alias("entries"), bool_or(is_error()).alias("failed"))
    )
    failed = traces.filter("failed").select("trace_id", "failed")
    weighted = lookup_join(
        filter_traced_logs(logs), failed, ["trace_id"], "left"
    ).withColumn("weight", weight)
    untraced = logs.filter(non_empty("trace_id").isNull()).withColumn("weight", lit(1))
    untraced.unionByName(
        weighted.filter(col("weight") > 0).drop("failed")
    ).write.parquet(path)
    return traces.withColumns({"kept": weight > 0, "weight": weight})


def build_daily_sketches(logs: DataFrame) -> DataFrame:
    """Count traced entries and build a HyperLogLog sketch of trace ids per project and day."""
    aggregations = {
        "entries": (count("*"), F.sum("entries")),
        "sketch": (
            hll_sketch_agg("trace_id", SKETCH_PRECISION),
            hll_union_agg("sketch"),
        ),
    }
    traced = filter_traced_logs(logs).withColumn("log_date", utc_day())
    return tree_aggregate(traced, ["project_id", "log_date"], aggregations)


def estimate_distinct_traces(sketches: DataFrame) -> DataFrame:
    """Estimate distinct traces per project by day, week and month using only the daily sketches."""
    period_starts = create_map(
        lit("day"),
        col("log_date"),
        lit("week"),
        trunc("log_date", "week"),
        lit("month"),
        trunc("log_date", "month"),
    )
    # Force a merge with a self-union: an unmerged sketch uses an order-dependent estimator.
    merged = hll_union(hll_union_agg("sketch"), hll_union_agg("sketch"))
    return (
        sketches.select("*", explode(period_starts).alias("period", "period_start"))
        .groupBy("project_id", "period", "period_start")
        .agg(
            F.sum("entries").alias("entries"),
            hll_sketch_estimate(merged).alias("traces"),
        )
    )
