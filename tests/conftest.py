"""Shared fixtures. ``TEST_DATA_DIR`` must contain the sample tables for each scale factor."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from logweir import configure
from logweir.scratch import create_scratch_dir
from logweir.store.dataset import Dataset
from logweir.store.log_store import LogStore
from tests import awkward_tables
from tests.builders import write_tables
from tests.compare import DuckDBTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def sample() -> DuckDBTables:
    """Sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return DuckDBTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> DuckDBTables:
    """Small edge-case tables with many nulls, ties, duplicates and boundary values."""
    return DuckDBTables(
        write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables(seed=1)
        )
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> DuckDBTables:
    """Empty input tables."""
    return DuckDBTables(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "awkward"])
def tables(request) -> DuckDBTables:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark) -> str:
    return create_scratch_dir(spark, "test")


@pytest.fixture
def dataset(spark) -> Dataset:
    return Dataset.scratch(spark)


@pytest.fixture
def store(dataset) -> LogStore:
    return LogStore.create(dataset)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
