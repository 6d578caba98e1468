"""Column helpers that avoid the performance pitfalls of the naive expressions."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from logweir.functions.variants import encode_non_ascii, string_at
from logweir.session import validate_session_config

# Path to the parsed JSON value in a column added by ``with_json``.
JSON_ROOT_PATH = "$[0]"

_END_SENTINEL = secrets.token_hex(8)


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is not inlined into downstream filters.

    Catalyst copies a projected expression into every filter that it pushes down, but a generator
    acts as a barrier. Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def with_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a variant column with ``text`` parsed at ``JSON_ROOT_PATH``, or null for invalid JSON.

    Spark's parser ignores anything after the first value. To reject trailing content, the text is
    parsed as the first element of an array whose second element must be a random sentinel.
    """
    validate_session_config(df.sparkSession)
    wrapped = concat(lit("["), encode_non_ascii(text), lit(f',"{_END_SENTINEL}"]'))
    parsed = with_column_no_inline(df, name, try_parse_json(wrapped))
    is_fully_parsed = try_variant_get(name, "$[1]", "string") == _END_SENTINEL
    return with_column_no_inline(parsed, name, when(is_fully_parsed, col(name)))


def with_labels(logs: DataFrame, *keys: str) -> DataFrame:
    """Add one column per key with its string value from ``labels``, or null if there is none."""
    parsed = with_json(logs, "_labels", col("labels"))
    labels = col("_labels")
    values = struct(
        *(string_at(labels, f"{JSON_ROOT_PATH}['{key}']").alias(key) for key in keys)
    )
    return parsed.select(*logs.columns, inline(array(values)))


def isin_hashes(column: str, hashes: Sequence[int]) -> Column:
    """Build ``isin`` for thousands of 64-bit hashes as one SQL string, avoiding a JVM call each."""
    literals = ", ".join(f"{value}L" for value in hashes)
    return F.expr(f"{column} IN ({literals})") if hashes else lit(False)
