"""Erase tenants' entries from the store, its quarantine and the raw archive, with an audit trail.

A single scan of each target table counts matching entries per partition. Only affected partitions
are rewritten, preserving their layout; the catalog then drops the old partitions and their files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, xxhash64

from logweir.collection.archive import (
    Archive,
    decode_archive_line,
    reencode_archive_line,
)
from logweir.collection.parse import parse
from logweir.collection.second_parse import parse_label_fallback
from logweir.folders import validate_folder_name
from logweir.functions.text import decode_partition_value
from logweir.functions.times import utc_day
from logweir.functions.variants import string_at
from logweir.operators.columns import JSON_ROOT_PATH, with_column_no_inline, with_json
from logweir.scratch import materialize
from logweir.store.load_table import LoadTable, PartitionSpec, new_load_id
from logweir.store.log_store import LogStore

TENANT_LABEL = "tenant"

_KEYS = ("project", "partition_date")
_COUNTS = ("erased", "kept", "unreadable")
_ERASED_SCHEMA = "request_id string, place string, project string, partition_date date, erased bigint"


@dataclass(frozen=True)
class _ErasureTarget:
    """A table to erase from, with the ``project`` and ``day`` expressions used as audit keys.

    ``decode`` adds ``labels`` and ``well_formed`` to stored rows, keeping them safe to write back.
    """

    name: str
    table: LoadTable
    project: Column
    day: Column
    decode: Callable[[DataFrame], DataFrame]

    def read(self, partitions: list[PartitionSpec] | None = None) -> DataFrame:
        return self.table.read(partitions).withColumns(
            dict(zip(_KEYS, (self.project, self.day)))
        )

    def steps(self) -> Iterator[list[PartitionSpec]]:
        if self.table.day_column:
            yield from self.table.settled_steps(self.table.days())
        elif partitions := self.table.settled_parts():
            yield partitions


def erase_tenants(
    store: LogStore, archive: Archive, tenants: Sequence[str], request_id: str
) -> DataFrame:
    """Erase every entry whose string label ``tenant`` exactly matches one of ``tenants``.

    Returns the request's ``erasure_audit`` rows: counts of ``erased``, ``kept`` and ``unreadable``
    entries per ``place``, ``project`` and ``partition_date``. Unreadable entries are retained
    entries that could not be parsed and may belong to any tenant. The audit omits tenant names.

    If interrupted, rerun with the same ``request_id``; the counts then cover both runs. Stop ingest
    and archiving gracefully first, since in-progress loads cannot be scanned.
    """
    targets = _erasure_targets(store, archive)
    if busy_targets := [
        target.name for target in targets if target.table.unfinished_appends()
    ]:
        raise RuntimeError(
            f"The {busy_targets[0]} has an unfinished load; complete it before erasing"
        )
    request_spec = {"request_id": validate_folder_name(request_id)}
    ledger = LoadTable(store.dataset, "erasure_ledger", ["request_id", "place"])
    ledger.create(_ERASED_SCHEMA)
    audit = LoadTable(store.dataset, "erasure_audit", ["request_id"])
    audit.create(f"{_ERASED_SCHEMA}, kept bigint, unreadable bigint")

    counts = audit.read([]).select("place", *_KEYS, *_COUNTS)
    for target in targets:
        for count_df in _erase_from(
            target, tenants, ledger, request_spec | {"place": target.name}
        ):
            counts = counts.unionByName(
                count_df.withColumn("place", lit(target.name)), True
            )
    totals = counts.groupBy("place", *_KEYS).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNTS)
    )
    audit_df = totals.withColumn("request_id", lit(request_id))
    audit.replace(audit.settled_parts(**request_spec), audit_df, new_load_id("audit"))
    return audit.read(audit.parts(**request_spec)).select(*totals.columns)


def _erasure_targets(store: LogStore, archive: Archive) -> list[_ErasureTarget]:
    def decode_records(df: DataFrame) -> DataFrame:
        return df.withColumn("well_formed", lit(True))

    def decode_lines(df: DataFrame) -> DataFrame:
        return parse(
            df.withColumns(
                {"value": decode_archive_line(), "line": reencode_archive_line()}
            )
        )

    null_project = lit(None).cast("string")
    source_project = decode_partition_value("source_project")
    return [
        _ErasureTarget(
            "store", store.entries, col("project_id"), col("log_date"), decode_records
        ),
        _ErasureTarget(
            "quarantine", store.quarantine, null_project, utc_day("publish_time"), parse
        ),
        _ErasureTarget(
            "archive", archive.table, source_project, col("arrival_date"), decode_lines
        ),
    ]


def _erase_from(
    target: _ErasureTarget,
    tenants: Sequence[str],
    ledger: LoadTable,
    ledger_spec: dict[str, str],
) -> list[DataFrame]:
    """Erase the tenants' entries from one target and return partial counts by audit key.

    Erasure counts are written to the ledger before each rewrite, under the same load ID, and are
    included only if the rewrite commits. An interruption therefore cannot lose or duplicate counts.
    """
    table, count_dfs = target.table, []
    partition_columns = [*table.partitioned_by, "load_id"]
    ledger_columns = {name: lit(value) for name, value in ledger_spec.items()}

    def read_with_erasure_flag(partitions: list[PartitionSpec]) -> DataFrame:
        df = target.read(partitions).withColumn(
            "_file", xxhash64("_metadata.file_path")
        )
        return _with_erasure_flag(target.decode(df), tenants)

    for partitions in target.steps():
        partition_counts = materialize(
            read_with_erasure_flag(partitions)
            .groupBy(*partition_columns, *_KEYS)
            .agg(
                count_if("goes").alias("erased"),
                count_if(~col("well_formed")).alias("unreadable"),
            )
        )
        count_dfs.append(partition_counts.select(*_KEYS, "unreadable"))
        erasure_counts = partition_counts.filter(col("erased") > 0)
        if affected := table.parts_matching(
            partitions, erasure_counts.select(*partition_columns)
        ):
            load_id = new_load_id("erased")
            ledger.append(erasure_counts.withColumns(ledger_columns), load_id)
            retained_df = read_with_erasure_flag(affected).filter(~col("goes"))
            if table.sorted_by:
                # Files are already range-partitioned, and new boundaries would need another scan.
                # The shuffle prevents a task from sorting all files in its input split at once.
                retained_df = retained_df.hint("rebalance", "_file")
            table.replace(affected, retained_df, load_id, balance=not table.sorted_by)
    committed = [
        spec for spec in ledger.parts(**ledger_spec) if table.has_load(spec["load_id"])
    ]
    retained_counts = target.read().groupBy(*_KEYS).agg(count("*").alias("kept"))
    return [
        *count_dfs,
        ledger.read(committed).select(*_KEYS, "erased"),
        retained_counts,
    ]


def _with_erasure_flag(entries: DataFrame, tenants: Sequence[str]) -> DataFrame:
    """Add the ``goes`` erasure flag, using the fallback parser for labels that fail to parse."""
    labels = col("labels")
    parsed_labels = col("_labels")
    tenant = coalesce(
        string_at(parsed_labels, f"{JSON_ROOT_PATH}.{TENANT_LABEL}"),
        parse_label_fallback(when(parsed_labels.isNull(), labels), TENANT_LABEL),
    )
    should_erase = coalesce(col("well_formed") & tenant.isin(list(tenants)), lit(False))
    return with_column_no_inline(
        with_json(entries, "_labels", labels), "goes", should_erase
    )
