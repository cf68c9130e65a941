"""Tests that rollups computed in different ways reconcile with each other."""

import pytest

from tapelake.functions.times import day_of
from tapelake.operators import rollups, trade_quality
from tapelake.sources.inputs import read_input
from tests.support import assert_matches_sql, values


@pytest.fixture
def inputs(spark, awkward_dir):
    return [
        read_input(spark, awkward_dir, name) for name in ("trades", "user_registry")
    ]


def test_coverage_reconciles_with_daily_and_country_rollups(inputs):
    def collect_daily_counts(df):
        return values(df.groupBy("day_ts").sum("tx_count"))

    trades, registry = inputs
    coverage = trade_quality.daily_country_coverage(trades, registry)
    country_totals = rollups.country_totals(trades, registry, day_of("event_ts"))
    assert collect_daily_counts(coverage) == collect_daily_counts(
        rollups.daily_trades(trades)
    )
    assert collect_daily_counts(
        coverage.filter("coverage = 'registered'")
    ) == collect_daily_counts(country_totals)
