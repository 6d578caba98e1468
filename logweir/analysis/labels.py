"""Reports on log entry labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    schema_of_variant,
    struct,
    try_variant_get,
    when,
)

from logweir.functions.text import parse_unsigned_int
from logweir.functions.variants import decode_non_ascii
from logweir.operators.columns import JSON_ROOT_PATH, with_json, with_labels
from logweir.operators.sketches import tree_aggregate

# A KLL sketch of this size has a rank error below 0.1% and uses less than 100 KB.
SKETCH_SIZE = 4096


def label_cardinality(logs: DataFrame) -> DataFrame:
    """Return the row count, cardinality and most frequent value per project and string label."""
    label_map = try_variant_get("document", JSON_ROOT_PATH, "map<string,variant>")
    string_value = when(
        schema_of_variant("member") == "STRING", col("member").cast("string")
    )
    counts = (
        with_json(logs, "document", col("labels"))
        .select("project_id", explode(label_map).alias("label_key", "member"))
        .groupBy("project_id", "label_key", string_value.alias("value"))
        .count()
        .filter(col("value").isNotNull())
    )
    most_frequent = F.min(struct((-col("count")).alias("negated"), "value"))
    return counts.groupBy(
        "project_id", decode_non_ascii(col("label_key")).alias("label_key")
    ).agg(
        F.sum("count").alias("entries"),
        count("*").alias("distinct_values"),
        decode_non_ascii(most_frequent["value"]).alias("top_value"),
        F.max("count").alias("top_entries"),
    )


def latency_percentiles(logs: DataFrame) -> DataFrame:
    """Estimate each component's p50, p95 and p99 ``latency_ms`` using mergeable KLL sketches."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    aggregations = {
        "entries": (count("*"), F.sum("entries")),
        "max_ms": (F.max("latency"), F.max("max_ms")),
        "sketch": (
            kll_sketch_agg_bigint("latency", SKETCH_SIZE),
            kll_merge_agg_bigint("sketch", SKETCH_SIZE),
        ),
    }
    latencies = (
        with_labels(logs, "component", "latency_ms")
        .withColumn("latency", parse_unsigned_int(col("latency_ms")).cast("long"))
        .filter(col("latency").isNotNull())
    )
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    ]
    keys = ["project_id", "component"]
    return tree_aggregate(latencies, keys, aggregations).select(
        *keys, "entries", *estimates, "max_ms"
    )
