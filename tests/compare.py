"""Compare Spark and DuckDB results, ignoring row order and floating-point rounding errors."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from logweir.plans.sql import with_common_ctes
from logweir.sources.tables import SCHEMAS, table_path


class DuckDBTables:
    """A directory of Parquet input tables, registered as DuckDB views."""

    def __init__(self, folder: str):
        self.folder = folder
        self.connection = duckdb.connect()
        self.connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = table_path(folder, name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
            )

    def rows(self, query: str) -> list[dict]:
        """Run a query that may reference the common CTEs and return its rows."""
        return self.connection.sql(with_common_ctes(query)).to_arrow_table().to_pylist()

    def assert_same(self, df: DataFrame, query: str) -> None:
        """Assert that a self-contained query returns the same columns, types and rows as ``df``."""
        actual = df.toArrow()
        expected = self.connection.sql(query).to_arrow_table()
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
        assert_same_rows(actual.to_pylist(), expected.to_pylist())


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first."""
    return [tuple(row.values()) for row in sorted(collect_dicts(df), key=_row_sort_key)]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            _is_close(left[name], right[name]) for name in right
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _row_sort_key(row: dict) -> list[tuple]:
    return [(value is not None, value) for value in row.values()]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right
