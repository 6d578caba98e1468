"""Spark session setup and configuration."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import format_string, parse_json

# Required for correctness: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only, so user-provided values take precedence.
PREFERRED_SETTINGS = {
    # The default, INT96, has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge sessions locally before the shuffle to reduce skew from high-volume traces.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a cluster, keep streaming state on executor disks rather than on the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local_master(spark: SparkSession) -> bool:
    """Return whether the session has a local master."""
    return spark.sparkContext.master.startswith("local")


def _local_settings(spark: SparkSession) -> dict[str, str]:
    """Target about one task per core; on small data, the defaults launch hundreds or just one."""
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply this library's settings to an existing session and return it."""
    mode_settings = (
        _local_settings(spark) if is_local_master(spark) else CLUSTER_SETTINGS
    )
    preferred = PREFERRED_SETTINGS | mode_settings
    unset = {
        key: value
        for key, value in preferred.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    if is_local_master(spark):
        _configure_worker_pythonpath(spark.sparkContext.environment)
    return spark


def _configure_worker_pythonpath(environment: dict[str, str]) -> None:
    """Add the package's parent directory to PYTHONPATH so local Python workers can import it."""
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[1])
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*existing_paths, root]))


def validate_session_config(spark: SparkSession) -> None:
    """Raise if any required setting differs, since that would silently change results."""
    if mismatched := [
        key for key, value in REQUIRED_SETTINGS.items() if spark.conf.get(key) != value
    ]:
        raise RuntimeError(
            f"Call logweir.configure(spark) first; it sets {', '.join(mismatched)}"
        )


def executors_read_utf8() -> bool:
    """Return whether executors preserve non-ASCII text in variants. Cached per application."""
    return _probe_charset(SparkSession.active().sparkContext.applicationId)


@cache
def _probe_charset(_application_id: str) -> bool:
    # Referencing the id column prevents constant folding on the driver.
    text = parse_json(format_string('"ü%d"', "id")).cast("string")
    return SparkSession.active().range(0, 1, 1, 1).select(text).first()[0] == "ü0"


@contextmanager
def streaming_settings(spark: SparkSession) -> Iterator[None]:
    """In local mode, cap shuffle partitions at the core count for queries started in this context.

    Every micro-batch checkpoints each partition's state, and AQE cannot coalesce those partitions.
    """
    key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(key)
    if is_local_master(spark):
        spark.conf.set(
            key, min(int(original_partitions), spark.sparkContext.defaultParallelism)
        )
    try:
        yield
    finally:
        spark.conf.set(key, original_partitions)


def get_session(app_name: str = "logweir") -> SparkSession:
    """Get or create a session, using the cluster's master, memory and catalog settings."""
    # Capturing the call site of each column expression costs a dozen JVM calls.
    conf = {"spark.python.sql.dataFrameDebugging.enabled": "false"}
    return configure(
        SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    )
