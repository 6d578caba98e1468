"""Raw archive of all source lines, unfiltered and unparsed."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.text import encode_partition_value, decode_partition_value
from logweir.functions.times import utc_day
from logweir.store.dataset import Dataset
from logweir.store.load_table import LoadTable
from logweir.store.retention import expire_daily_partitions
from logweir.streaming.batches import start_foreach_batch

ARCHIVE_TABLE = "raw_archive"
ARCHIVE_DAYS = 30

_BYTE_ORDER_MARK = "\ufeff"


class Archive:
    """The ``raw_archive`` text table: one entry per line, partitioned by source and arrival day."""

    def __init__(self, dataset: Dataset):
        self.table = LoadTable(
            dataset, ARCHIVE_TABLE, ["source_project", "arrival_date"]
        ).create(
            "line string, source_project string, arrival_date date",
            using="text",
            lineSep="\n",
        )

    def append(self, entries: DataFrame, load_id: str) -> None:
        """Archive a batch of source entries, partitioned by arrival date rather than event date.

        Lines must not contain line feeds, which would split them into multiple rows.
        """
        lines = entries.select(
            _escape_leading_boms(col("line")).alias("line"),
            encode_partition_value("source_project").alias("source_project"),
            utc_day("received_at").alias("arrival_date"),
        )
        self.table.append(lines, load_id)

    def start(
        self, entries: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Archive a stream of source entries with exactly-once semantics across restarts."""
        return start_foreach_batch(
            entries, checkpoint, self.append, every, [self.table]
        )

    def read(self) -> DataFrame:
        """Return every archived ``line`` with its ``source_project`` and ``arrival_date``."""
        return self.table.read().select(
            decode_partition_value("source_project").alias("source_project"),
            "arrival_date",
            decode_archive_line().alias("line"),
        )

    def compact(self, before: date) -> None:
        """Compact batches before the cutoff date into one load per source and day."""
        self.table.consolidate(before, line=reencode_archive_line())

    def expire(
        self, as_of: date | datetime, days: int = ARCHIVE_DAYS, dry_run: bool = False
    ) -> int:
        """Drop partitions that arrived before the retention cutoff and return their count."""
        return expire_daily_partitions(self.table, as_of, days, dry_run)


def decode_archive_line() -> Column:
    """Decode the archive table's ``line`` column to its original text."""
    return _unescape_leading_boms(col("line"))


def reencode_archive_line() -> Column:
    """Re-encode an archived line so it can be safely rewritten at any position in a file."""
    return _escape_leading_boms(decode_archive_line())


def write_archive_files(entries: DataFrame, folder: str) -> None:
    """Export the ``line`` of each entry to a new folder of text files that a backfill can read."""
    entries.select(_escape_leading_boms(col("line"))).write.text(folder, lineSep="\n")


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read text files, such as one source's archive, into a ``line`` column."""
    raw_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return raw_df.select(_unescape_leading_boms(col("value")).alias("line"))


def _escape_leading_boms(line: Column) -> Column:
    """Double leading byte order marks, since the text reader strips one at the start of a file."""
    escaped = regexp_replace(line, f"^{_BYTE_ORDER_MARK}+", "$0$0")
    return when(line.startswith(_BYTE_ORDER_MARK), escaped).otherwise(line)


def _unescape_leading_boms(line: Column) -> Column:
    unescaped = regexp_replace(line, rf"\G{_BYTE_ORDER_MARK}{{1,2}}", _BYTE_ORDER_MARK)
    return when(line.startswith(_BYTE_ORDER_MARK), unescaped).otherwise(line)
