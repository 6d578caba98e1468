"""Run user-supplied SQL against the store, restricted to a time range."""

from __future__ import annotations

import threading
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logweir.functions.records import DATED_VIEW, SHARD_TABLE_PREFIX, stored_between
from logweir.store.log_store import PARTITION_COLUMNS, LogStore

# Temporary views are session-scoped, so statements must be analysed one at a time.
_temp_view_lock = threading.Lock()


def run_sql(
    store: LogStore,
    statement: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Run a SQL statement on the records in ``[start, end)``. Both bounds are optional.

    The statement should reference the shard views, ``stored_logs`` or ``dated_logs`` by unqualified
    name. They keep their usual schemas, and date partitions outside the range are pruned.
    Dataset-qualified names still resolve to the unfiltered views.
    """
    filtered_df = store.read().filter(stored_between(start, end))
    shard_dfs = {
        f"{SHARD_TABLE_PREFIX}{shard}": filtered_df.filter(col("shard") == shard)
        for shard in range(1, store.shards + 1)
    }
    record_dfs = shard_dfs | {"stored_logs": filtered_df}
    views = {name: df.drop(*PARTITION_COLUMNS) for name, df in record_dfs.items()}
    with _temp_view_lock, ExitStack() as stack:
        for name, df in (views | {DATED_VIEW: filtered_df}).items():
            df.createTempView(name)
            stack.callback(store.spark.catalog.dropTempView, name)
        return store.spark.sql(statement)
