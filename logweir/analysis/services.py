"""Service call graph analysis, based on parent-child span links in the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from logweir.analysis.traces import filter_traced_logs
from logweir.functions.severity import is_error
from logweir.functions.text import parse_unsigned_int
from logweir.operators.columns import with_labels
from logweir.operators.graphs import page_rank, shortest_hops
from logweir.operators.joins import lookup_join, salted_join
from logweir.scratch import materialize


def extract_service_calls(logs: DataFrame, projects: DataFrame) -> DataFrame:
    """Extract calls between services, named '<project>/<component>', with their ``trace_id``.

    A calls B when a row of B references a span of A as its ``parent_span``; the call is ``failed``
    if any such row is an error. Only registered projects are included. Each side of the join is
    pre-aggregated to one row per span and service, however many entries or children a span has.
    """
    project_ids = projects.select("project_id")
    project_logs = lookup_join(
        filter_traced_logs(logs), project_ids, ["project_id"], "left_semi"
    )
    role = col("role")
    join_keys = ["trace_id", "span"]
    span_by_role = create_map(lit("owner"), "span_id", lit("child"), "parent_span")
    span_refs = materialize(
        with_labels(project_logs, "component", "parent_span")
        .withColumn("service", concat("project_id", lit("/"), "component"))
        .select("*", explode(span_by_role).alias("role", "span"))
        .dropna(subset=["service", "span"])
        .groupBy(*join_keys, "service", "role")
        .agg(bool_or(is_error()).alias("failed"))
    )
    callers = span_refs.filter(role == "owner").select(
        *join_keys, col("service").alias("caller")
    )
    callees = span_refs.filter(role == "child").withColumnRenamed("service", "callee")
    return (
        salted_join(callees, callers, join_keys)
        .filter(col("caller") != col("callee"))
        .select("caller", "callee", "trace_id", "failed")
    )


def dependencies(service_calls: DataFrame) -> DataFrame:
    """Count the traces containing each caller-callee pair, and those where the call failed."""
    return (
        service_calls.groupBy("caller", "callee", "trace_id")
        .agg(bool_or("failed").alias("failed"))
        .groupBy("caller", "callee")
        .agg(count("*").alias("traces"), count_if("failed").alias("failed_traces"))
    )


def latency_breakdown(logs: DataFrame) -> DataFrame:
    """Compute total span latency and self time per project and component.

    A span's latency is the maximum ``latency_ms`` of its rows. Self time subtracts the latency of
    its child spans and is clamped to 0, since calls may run in parallel. Child spans without a
    service are still subtracted, and self-referencing parent links are ignored.
    """
    span_keys = ["trace_id", "span_id"]
    service_keys = ["project_id", "component"]
    has_service = col("project_id").isNotNull() & col("component").isNotNull()
    span_logs = filter_traced_logs(logs).filter(col("span_id") != "")
    spans = materialize(
        with_labels(span_logs, "component", "parent_span", "latency_ms")
        .groupBy(*span_keys)
        .agg(
            F.min(when(has_service, struct(*service_keys))).alias("service"),
            F.min(nullif("parent_span", "span_id")).alias("parent_span"),
            F.max(parse_unsigned_int(col("latency_ms"))).alias("latency"),
        )
        .filter(col("latency").isNotNull())
    )
    child_time = (
        spans.groupBy("trace_id", "parent_span")
        .sum("latency")
        .toDF(*span_keys, "waited")
    )
    self_time = greatest(col("latency") - coalesce("waited", lit(0)), lit(0))
    return (
        spans.dropna(subset="service")
        .join(child_time, span_keys, "left")
        .groupBy("service.project_id", "service.component")
        .agg(
            count("*").alias("spans"),
            F.sum("latency").alias("total_ms"),
            F.sum(self_time).alias("own_ms"),
        )
        .withColumn("own_share", try_divide("own_ms", "total_ms"))
    )


def _edges(service_calls: DataFrame) -> DataFrame:
    return service_calls.select(col("caller").alias("src"), col("callee").alias("dst"))


def blast_radius(service_calls: DataFrame) -> DataFrame:
    """Return each service's direct and transitive dependents with their shortest-path ``hops``."""
    return shortest_hops(_edges(service_calls)).select(
        col("dst").alias("service"), col("src").alias("dependent"), "hops"
    )


def criticality(service_calls: DataFrame) -> DataFrame:
    """Compute each service's distinct caller and callee counts and its call graph PageRank."""
    return page_rank(_edges(service_calls)).withColumnsRenamed(
        {"node": "service", "in_degree": "callers", "out_degree": "callees"}
    )
