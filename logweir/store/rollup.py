"""Hourly rollup table, updated incrementally with each load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from logweir.functions.severity import is_error
from logweir.functions.times import HOUR, period_start, utc_day
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable

_SCHEMA = """
    project_id string, hour_start timestamp, entries bigint, errors bigint, first_load int,
    last_load int, log_date date"""


class HourlyRollup:
    """Maintains entry and error counts per project and hour in the ``hourly_rollup`` table."""

    def __init__(self, dataset: Dataset):
        self.table = LoadTable(dataset, "hourly_rollup", ["log_date"]).create(_SCHEMA)

    def merge(self, logs: DataFrame, load_number: int) -> None:
        """Merge a load's counts into the rollup. Idempotent for a given ``load_number``.

        Reads only that load's rows and rewrites only the affected date partitions.
        """
        counts = (
            logs.groupBy(
                "project_id", period_start("timestamp", HOUR).alias("hour_start")
            )
            .agg(count("*").alias("entries"), count_if(is_error()).alias("errors"))
            .withColumns(
                {"first_load": lit(load_number), "last_load": lit(load_number)}
            )
            .withColumn("log_date", utc_day("hour_start"))
        )
        merge_aggs = {
            "entries": F.sum("entries"),
            "errors": F.sum("errors"),
            "first_load": F.min("first_load"),
            "last_load": F.max("last_load"),
        }
        self.table.merge(
            counts, ["project_id", "hour_start"], merge_aggs, f"load-{load_number}"
        )

    def read(self) -> DataFrame:
        """Return the rollup, including each hour's lowest and highest contributing load number."""
        return self.table.read().drop("log_date", "load_id")
