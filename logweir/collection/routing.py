"""Filter entries at the source and route them to their destinations unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    lit,
    nullif,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from logweir.collection.parse import parse
from logweir.functions.severity import severity_at_least, severity_rank
from logweir.functions.text import encode_partition_value, utf8_bytes
from logweir.operators.joins import lookup_join
from logweir.sources.topic import Topic, to_messages
from logweir.streaming.batches import start_foreach_batch


@dataclass(frozen=True)
class Route:
    """A filter for well-formed entries that meet a minimum severity or have a listed resource type."""

    min_severity: str = "WARNING"
    resource_types: Sequence[str] = ("k8s_container", "cloud_run_revision")

    def decision(self) -> Column:
        """Classify a parsed row as 'malformed', 'by_severity', 'by_resource' or 'dropped'."""
        return (
            when(~col("well_formed"), "malformed")
            .when(severity_at_least(self.min_severity), "by_severity")
            .when(col("resource_type").isin(list(self.resource_types)), "by_resource")
            .otherwise("dropped")
        )

    def select(self, entries: DataFrame) -> DataFrame:
        """Return the source entries whose ``line`` matches this route, with columns unchanged."""
        matches_route = self.decision().isin("by_severity", "by_resource")
        return parse(entries, "line").filter(matches_route).select(*entries.columns)


CENTRAL_ROUTE = Route()


def fan_in(
    sources: Mapping[str, DataFrame], source_col: str = "source_project"
) -> DataFrame:
    """Union batches or streams, adding the source name as ``source_col``. Duplicates are kept."""
    tagged = (df.withColumn(source_col, lit(name)) for name, df in sources.items())
    return reduce(DataFrame.unionByName, tagged)


def start_forwarding(
    entries: DataFrame,
    topic: Topic,
    checkpoint: str,
    route: Route = CENTRAL_ROUTE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that publishes source lines matching the route, byte for byte."""
    messages = to_messages(
        route.select(entries), "source_project", "entry_id", col("line")
    )
    return start_foreach_batch(
        messages, checkpoint, topic.publish, trigger_interval, [topic]
    )


def route_report(entries: DataFrame, route: Route = CENTRAL_ROUTE) -> DataFrame:
    """Return the entry count, bytes and share of entries per source and routing decision."""
    decision_totals = (
        parse(entries, "line")
        .groupBy("source_project", route.decision().alias("decision"))
        .agg(count("*").alias("entries"), F.sum(utf8_bytes("line")).alias("bytes"))
    )
    # Each window partition has at most four rows, one per decision.
    source_total = F.sum("entries").over(Window.partitionBy("source_project"))
    return decision_totals.withColumn("share", col("entries") / source_total)


def match_sinks(entries: DataFrame, sinks: DataFrame) -> DataFrame:
    """Return one row per entry and destination, with the number of matching ``sinks``.

    A sink with no filter matches every line from its source, including malformed ones. Sinks are
    grouped by destination before the join, which avoids a shuffle to deduplicate the lines.
    """
    no_type_filter = col("resource_types").isNull() | (size("resource_types") == 0)
    rule = struct(
        (col("min_severity").isNull() & no_type_filter).alias("takes_all"),
        nullif(severity_rank("min_severity"), lit(0)).alias("min_rank"),
        "resource_types",
    )
    rules = sinks.groupBy("source_project", "destination").agg(
        collect_list(rule).alias("rules")
    )

    def matches_sink(sink: Column) -> Column:
        matches_type = array_contains(sink["resource_types"], col("resource_type"))
        matches_filter = (col("rank") >= sink["min_rank"]) | matches_type
        return sink["takes_all"] | (col("well_formed") & matches_filter)

    parsed = parse(entries, "line").withColumn("rank", severity_rank())
    return (
        lookup_join(parsed, rules, ["source_project"])
        .withColumn("sinks", size(F.filter("rules", matches_sink)))
        .filter(col("sinks") > 0)
        .select("entry_id", "destination", "source_project", "sinks", "line")
    )


def fan_out(entries: DataFrame, sinks: DataFrame, output_dir: str) -> DataFrame:
    """Write each destination's entries to ``<output_dir>/to=<destination>`` and read them back."""
    matched = match_sinks(entries, sinks)
    matched.withColumn("to", encode_partition_value("destination")).write.partitionBy(
        "to"
    ).parquet(output_dir)
    reader = entries.sparkSession.read.schema(matched.schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(output_dir)
