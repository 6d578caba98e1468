"""Collection pipeline audits: truncation loss, delivery reconciliation and schema profiling."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    countDistinct,
    count_if,
    create_map,
    flatten,
    greatest,
    inline,
    length,
    lit,
    map_entries,
    parse_json,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from logweir.collection.parse import parse, filter_storable, with_parsed_document
from logweir.collection.routing import CENTRAL_ROUTE, Route
from logweir.functions.text import MAX_MESSAGE_CHARS, payload_digest, truncate
from logweir.functions.times import utc_day
from logweir.functions.variants import is_object, decode_non_ascii
from logweir.operators.columns import JSON_ROOT_PATH
from logweir.scratch import materialize_with_metrics

# Number of nesting levels expanded in each envelope profiling pass.
LEVELS_PER_PASS = 3


def truncation_loss(
    messages: DataFrame, max_chars: int = MAX_MESSAGE_CHARS
) -> DataFrame:
    """Count truncated messages and lost code points per project."""
    lengths = filter_storable(parse(messages)).select(
        "project_id",
        coalesce(length("message"), lit(0)).cast("long").alias("sent"),
        coalesce(length(truncate(col("message"), max_chars)), lit(0)).alias("stored"),
    )
    excess_chars = greatest(col("sent") - max_chars, lit(0))
    return lengths.groupBy("project_id").agg(
        count("*").alias("entries"),
        count_if(excess_chars > 0).alias("truncated"),
        F.sum(excess_chars).alias("chars_lost"),
        F.sum("stored").alias("chars_stored"),
        F.max("sent").alias("longest"),
    )


def reconcile_forwarding(
    entries: DataFrame, messages: DataFrame, route: Route = CENTRAL_ROUTE
) -> DataFrame:
    """Count routed entries that are missing, delivered once or duplicated, per source and day.

    Entries match messages with identical bytes; redeliveries of a message count as one match.
    Both sides are pre-aggregated by digest so heavily duplicated lines do not explode the join.
    """
    expected = (
        route.select(entries)
        .groupBy(
            payload_digest("line").alias("digest"),
            "source_project",
            utc_day("received_at").alias("arrival_date"),
        )
        .count()
    )
    delivered = messages.groupBy(payload_digest("value").alias("digest")).agg(
        (F.min("message_id") == F.max("message_id")).alias("once")
    )

    def count_entries_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        expected.join(delivered, "digest", "left")
        .groupBy("source_project", "arrival_date")
        .agg(
            F.sum("count").alias("expected"),
            count_entries_if(col("once").isNull()).alias("missing"),
            count_entries_if(col("once")).alias("delivered_once"),
            count_entries_if(~col("once")).alias("repeated"),
        )
    )


def profile_envelopes(messages: DataFrame) -> DataFrame:
    """Return the distinct message count and first/last seen times per key path and JSON type.

    Objects are traversed to any depth; arrays are not traversed. Messages are first grouped by
    schema (their list of paths and types). There are few distinct schemas, so keys are counted
    per schema rather than per message.
    """
    root = struct(
        lit(None).cast("string").alias("path"),
        try_variant_get("document", JSON_ROOT_PATH, "variant").alias("value"),
    )
    objects = (
        with_parsed_document(messages)
        .filter(
            col("parse_error").isNull() & is_object(col("document"), JSON_ROOT_PATH)
        )
        .select("message_id", "publish_time", array(root).alias("unopened"))
        .withColumn("keys", array().cast("array<struct<path:string,json_type:string>>"))
    )
    schemas = (
        _expand_levels(objects)
        .groupBy("keys", "unopened")
        .agg(
            countDistinct("message_id").alias("messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )
    while True:
        schemas, metrics = materialize_with_metrics(
            schemas, shapes=count_if(size("unopened") > 0)
        )
        if not metrics["shapes"]:
            break
        schemas = _expand_levels(
            schemas.withColumn("unopened", _transform_pending_values(parse_json))
        )
    return (
        schemas.select("*", inline(array_distinct("keys")))
        .groupBy(decode_non_ascii(col("path")).alias("path"), "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _expand_levels(df: DataFrame) -> DataFrame:
    """Expand several levels of ``unopened`` and serialize the rest to JSON to allow grouping."""
    expanded_df = reduce(lambda acc, _: _expand_level(acc), range(LEVELS_PER_PASS), df)
    return expanded_df.withColumn("unopened", _transform_pending_values(to_json))


def _transform_pending_values(convert: Callable[[Column], Column]) -> Column:
    return transform(
        "unopened", lambda item: item.withField("value", convert(item["value"]))
    )


def _expand_level(df: DataFrame) -> DataFrame:
    """Append the members of ``unopened`` objects to ``keys`` and queue any nested objects."""

    def extract_members(parent: Column) -> Column:
        return transform(
            map_entries(parent["value"].cast("map<string,variant>")),
            lambda member: struct(
                concat_ws(".", parent["path"], member["key"]).alias("path"),
                _json_type(member["value"]).alias("json_type"),
                member["value"].alias("value"),
            ),
        )

    nested_objects = F.filter("members", lambda member: member["json_type"] == "object")
    return (
        df.withColumn("members", flatten(transform("unopened", extract_members)))
        .withColumns(
            {
                "keys": concat(
                    "keys", transform("members", lambda m: m.dropFields("value"))
                ),
                "unopened": transform(
                    nested_objects, lambda m: m.dropFields("json_type")
                ),
            }
        )
        .drop("members")
    )


def _json_type(value: Column) -> Column:
    type_names = {
        "STRING": "string",
        "ARRAY": "array",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    sql_to_json_type = create_map(
        *(lit(name) for pair in type_names.items() for name in pair)
    )
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    non_object_type = coalesce(
        try_element_at(sql_to_json_type, sql_type), lit("number")
    )
    return when(is_object(value), "object").otherwise(non_object_type)
