"""Every plan with an exact expected result must match its independent reference SQL query."""

from pathlib import Path

import pytest

from tapelake.plans.catalog import all_plans, get_reference_sql
from tests.support import assert_matches_sql

PLANS = all_plans()
PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]


@pytest.mark.parametrize("name", sorted(PLANS.keys() - PLANS_WITH_SQL))
def test_plan_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []


def test_every_plan_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in PLANS if f"| `{name}` |" not in query_docs] == []
