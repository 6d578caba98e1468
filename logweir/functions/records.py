"""Sharding, partition pruning and size expressions for log records."""

from __future__ import annotations

import operator
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, conv, lit, md5, substring
from pyspark.sql.types import StringType

from logweir.functions.text import utf8_bytes
from logweir.functions.times import as_utc
from logweir.schema import RECORD_SCHEMA

# Default number of shard tables, and the table name prefix that precedes the shard number.
SHARDS = 4
SHARD_TABLE_PREFIX = "real_time_logs_shard_"

# View over all records, including their shard and date.
DATED_VIEW = "dated_logs"


def shard_of(project_id: Column | str = "project_id", shards: int = SHARDS) -> Column:
    """Return a project's 1-based shard. MD5 is stable across processes and SQL engines."""
    hash_prefix = substring(md5(coalesce(project_id, lit(""))), 1, 8)
    return (conv(hash_prefix, 16, 10).cast("long") % shards + 1).cast("int")


def shard_table_name(shard: Column) -> Column:
    """Return the SQL table name for a shard."""
    return concat(lit(SHARD_TABLE_PREFIX), shard.cast("string"))


def stored_between(start: datetime | None, end: datetime | None) -> Column:
    """Build a filter for timestamps in ``[start, end)`` that also prunes ``log_date`` partitions."""
    predicate = lit(True)
    if start is not None:
        lower = as_utc(start)
        predicate &= (col("timestamp") >= lower) & (col("log_date") >= lower.date())
    if end is not None:
        upper = as_utc(end) - timedelta(microseconds=1)
        predicate &= (col("timestamp") <= upper) & (col("log_date") <= upper.date())
    return predicate


def record_bytes() -> Column:
    """Sum the UTF-8 sizes of a stored row's string columns, for measuring capacity and cost."""
    string_cols = [
        field.name for field in RECORD_SCHEMA if field.dataType == StringType()
    ]
    return reduce(operator.add, map(utf8_bytes, string_cols))
