"""Every exact plan matches its reference SQL statement, and every plan handles empty input."""

import re

import pytest

from logweir.cli import PLANS
from logweir.plans.sql import load_statements
from tests.builders import get_physical_plan

STATEMENTS = load_statements()

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(spark, tables, name):
    result = PLANS[name](spark, tables.folder)
    plan = get_physical_plan(result, "simple")
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    tables.assert_same(result, STATEMENTS[name])


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        (
            "entries_over_time",
            "EqualTo(resource_type,gcs_bucket)",
            "timestamp resource_type",
        ),
        ("dashboard_trend", "GreaterThanOrEqual(timestamp", "timestamp resource_type"),
        ("release_regressions", "project_id", "timestamp severity project_id labels"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample, name, pushed, columns
):
    plan = get_physical_plan(PLANS[name](spark, sample.folder))
    assert pushed in re.search("PushedFilters: (.*)", plan)[1]
    assert (
        re.findall(r"(\w+):\w+", re.search("ReadSchema: (.*)", plan)[1])
        == columns.split()
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(spark, empty, name):
    result = PLANS[name](spark, empty.folder)
    if name in STATEMENTS:
        empty.assert_same(result, STATEMENTS[name])
    else:
        assert result.collect() == []
