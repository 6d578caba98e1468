"""Recover entries that regular ingestion missed or rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    lit,
    unix_date,
)

from logweir.collection.parse import (
    parse,
    truncate_messages,
    add_ingestion_metadata,
    filter_storable,
)
from logweir.functions.records import shard_of
from logweir.functions.times import utc_day
from logweir.operators.joins import lookup_join, null_safe_join
from logweir.schema import BAD_TIMESTAMP, ENTRY_COLUMNS, ENTRY_SCHEMA, MESSAGE_SCHEMA
from logweir.scratch import materialize
from logweir.store.load_table import LoadTable, new_load_id
from logweir.store.log_store import LogStore


def merge_replay(messages: DataFrame, store: LogStore) -> DataFrame:
    """Deduplicate the entries in ``messages`` and insert those not already in the store.

    Only the shard and date partitions affected by the replay are read, and only rows with a matching
    timestamp are compared on all columns. Returns ``inserted`` and ``skipped`` per ``log_date``.
    """
    replayed = materialize(
        truncate_messages(filter_storable(parse(messages)))
        .groupBy(*ENTRY_COLUMNS)
        .count()
    )
    shard = shard_of(shards=store.shards)
    epoch_day = unix_date(utc_day())
    shards, epoch_days = replayed.agg(
        collect_set(shard), collect_set(epoch_day)
    ).first()
    dates = [date_from_unix_date(lit(day)) for day in epoch_days]
    partition_filter = col("shard").isin(shards) & col("log_date").isin(dates)
    candidates = store.read().filter(partition_filter).select(*ENTRY_COLUMNS)
    timestamps = replayed.select("timestamp").distinct()
    existing = lookup_join(
        candidates, timestamps, ["timestamp"], "left_semi"
    ).distinct()
    missing = null_safe_join(replayed, existing, ENTRY_COLUMNS, "left_anti").select(
        *ENTRY_COLUMNS
    )
    load_id = new_load_id("replay")
    store.append(add_ingestion_metadata(materialize(missing)), load_id)

    replayed_counts = replayed.groupBy(utc_day().alias("log_date")).agg(
        F.sum("count").alias("all")
    )
    inserted_counts = (
        store.entries.read()
        .filter(col("load_id") == load_id)
        .groupBy("log_date")
        .count()
    )
    return (
        replayed_counts.join(inserted_counts, "log_date", "left")
        .withColumn("inserted", coalesce("count", lit(0)))
        .select("log_date", "inserted", (col("all") - col("inserted")).alias("skipped"))
    )


def repair_quarantined_entries(store: LogStore) -> DataFrame:
    """Store entries quarantined only for a bad timestamp, using their publish time instead.

    The repair has three idempotent steps: stage the entries in ``repaired_entries``, append them
    to the store, and remove them from quarantine. The staging table also prevents a redelivered
    message from being repaired twice. Returns all entries repaired so far.
    """
    repairs = LoadTable(store.dataset, "repaired_entries")
    repairs.create(f"message_id bigint, {ENTRY_SCHEMA.toDDL()}")
    quarantine = store.quarantine
    is_repairable = col("message_id").isNotNull() & col("publish_time").isNotNull()
    bad_timestamp_parts = quarantine.settled_parts(reject_reason=BAD_TIMESTAMP)
    candidates = quarantine.read(bad_timestamp_parts).filter(is_repairable)
    parts = quarantine.parts_matching(bad_timestamp_parts, candidates.select("load_id"))

    if parts:
        repaired = (
            truncate_messages(
                parse(candidates.select(*MESSAGE_SCHEMA.names).distinct())
            )
            .withColumn("timestamp", col("publish_time"))
            .join(repairs.read(), ["message_id", "timestamp"], "left_anti")
        )
        repairs.append(repaired, new_load_id("repair"))
    for part in repairs.settled_parts():
        load_id = part["load_id"]
        # Loads without this prefix are compactions of repairs that are already stored.
        if load_id.startswith("repair-") and not store.entries.has_load(load_id):
            store.append(
                add_ingestion_metadata(repairs.read([part]).select(*ENTRY_COLUMNS)),
                load_id,
            )
    if parts:
        quarantine.replace(
            parts,
            quarantine.read(parts).filter(~is_repairable),
            new_load_id("unrepaired"),
        )
    return (
        repairs.read()
        .drop("load_id")
        .withColumn("shard", shard_of(shards=store.shards))
    )
