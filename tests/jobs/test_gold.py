"""Test the gold rebuild and the dashboard that reads its exports."""

from datetime import date

import pytest

from tapelake.functions.times import DateRange
from tapelake.jobs import gold
from tapelake.jobs.dashboard import Dashboard
from tapelake.lake import TICK_EXPORT
from tapelake.operators import rollups
from tapelake.operators.dashboard import Filters
from tapelake.operators.rollups import PRICE_TABLES, TRADE_TABLES
from tests.support import (
    time_at,
    with_failing_column,
    make_dataframe,
    tick,
    trade,
    users,
    values,
)


@pytest.fixture
def trades(spark):
    return make_dataframe(
        spark,
        "trades",
        [trade(time_at(days=day), price=1.0 + day) for day in (2, 0, 1)],
    )


@pytest.fixture
def ticks(spark):
    return make_dataframe(spark, "price_ticks", [tick(), tick(exchange="okx")])


@pytest.fixture
def registry(spark):
    return make_dataframe(spark, "user_registry", users(XA=[1]))


def test_all_five_tables_are_exported_under_one_run_id(lake, trades, ticks, registry):
    report = gold.refresh_gold(lake, trades, ticks, registry)
    for name in (*TRADE_TABLES, *PRICE_TABLES):
        assert report.outputs[f"{name}_export"].path.endswith(
            f"/{name}__{report.run_id}"
        )
        assert values(lake.exports.latest(name)) == values(lake.gold(name).read())
        assert report.outputs[name].rows == lake.gold(name).read().count()
    assert [row.avg_price for row in lake.exports.latest("daily").collect()] == [
        1.0,
        2.0,
        3.0,
    ]


def test_failed_publish_preserves_existing_tables(lake, trades, registry):
    gold.refresh_gold(lake, trades, None, registry)
    new_tables = rollups.build_gold_tables(trades.limit(1), None, registry)
    with pytest.raises(Exception, match="lost disk"):
        gold.publish(
            lake,
            "9",
            new_tables
            | {"country_daily": with_failing_column(new_tables["daily"], "tx_count")},
        )
    assert [df.count() for df in gold.read_published_tables(lake).values()] == [3, 3, 3]
    assert lake.exports.latest("hourly").count() == 3


def test_trade_tables_and_panels_are_built_without_ticks(lake, trades, registry):
    lake.silver("trades").replace(trades)
    gold.refresh_from_silver(lake, registry)
    assert tuple(gold.read_published_tables(lake)) == TRADE_TABLES
    dashboard_tables = Dashboard.load(lake.exports).tables()
    panels = set(values(dashboard_tables["panels"], "panel"))
    assert panels == {"kpi", "daily_price", "daily_volume", "top_country"}
    assert set(values(dashboard_tables["previews"], "table_name")) == set(TRADE_TABLES)
    assert values(dashboard_tables["options"]) == [
        (date(2026, 1, 2), date(2026, 1, 4), [])
    ]


def test_dashboard_error_lists_missing_rollups(lake, trades):
    lake.exports.write("1", {"hourly": rollups.hourly_trades(trades)})
    with pytest.raises(
        FileNotFoundError, match="daily, country_daily. Run the gold job"
    ):
        Dashboard.load(lake.exports)


def test_filters_apply_to_panels_but_not_options(lake, trades, ticks, registry):
    gold.refresh_gold(lake, trades, ticks, registry)
    lake.exports.write("1", {TICK_EXPORT: ticks})
    filters = Filters(DateRange(date(2026, 1, 2), date(2026, 1, 3)), exchanges=["okx"])
    dashboard_tables = Dashboard.load(lake.exports).tables(filters)
    metrics = {
        (row.panel, row.label): row.value
        for row in dashboard_tables["panels"].collect()
    }
    assert (
        metrics["kpi", "tx_count"] == 2 and metrics["kpi", "mean_of_daily_avg"] == 1.5
    )
    assert ("latest_price", "okx") in metrics and ("exchange_hourly", "okx") in metrics
    assert "kraken" not in {label for _, label in metrics}
    assert values(dashboard_tables["ticks"], "exchange") == ["okx"]
    assert values(dashboard_tables["options"], "exchanges") == [["kraken", "okx"]]
