"""DuckDB reference queries that tests use to verify plans with exact results.

The queries expect each input table as a view of the same name, and the UTC time zone.
"""

from __future__ import annotations

from importlib import resources

_SQL_FILES = resources.files(__name__)


def with_common_ctes(query: str) -> str:
    """Wrap a query with the CTEs defined in ``common.sql``."""
    ctes = (_SQL_FILES / "common.sql").read_text(encoding="utf-8")
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def load_statements() -> dict[str, str]:
    """Load the available reference queries with their common CTEs, keyed by plan name."""
    files = sorted(_SQL_FILES.iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): with_common_ctes(
            file.read_text(encoding="utf-8")
        )
        for file in files
        if file.name.endswith(".sql") and file.name != "common.sql"
    }
