"""Tests for dashboard time windows, filters and KPIs."""

import pytest

from tapelake.operators import dashboard, rollups
from tapelake.operators.dashboard import Filters
from tests.support import NOON, time_at, make_dataframe, tick, trade, users, values


@pytest.fixture
def ticks(spark):
    rows = [
        tick(time_at(hours=-2, microseconds=-1), 1.0),
        tick(time_at(hours=-2), 2.0),
        tick(NOON, 3.0, exchange="okx"),
        tick(time_at(hours=-3), 4.0, exchange="bybit"),
    ]
    return make_dataframe(spark, "price_ticks", rows)


@pytest.mark.parametrize(
    ("exchanges", "prices"),
    [(None, [2.0, 3.0]), (["kraken", "bybit"], [2.0]), ([], [])],
)
def test_recent_window_ends_at_latest_tick_across_exchanges(ticks, exchanges, prices):
    assert (
        values(dashboard.filter_recent_ticks(ticks, exchanges), "last_price") == prices
    )


def test_latest_prices_exclude_stale_exchanges(ticks):
    latest = values(dashboard.get_latest_prices(ticks), "exchange", "last_price")
    assert latest == [("kraken", 2.0), ("okx", 3.0)]


def test_latest_price_breaks_timestamp_ties_by_arrival_time(spark):
    rows = [
        tick(NOON, 9.0),
        *(tick(NOON, price, arrived_at=time_at(seconds=1)) for price in (1.0, 2.0)),
    ]
    assert values(
        dashboard.get_latest_prices(make_dataframe(spark, "price_ticks", rows)),
        "last_price",
    ) == [2.0]


def test_average_price_kpi_weights_days_equally(spark):
    trades = make_dataframe(
        spark, "trades", [*[trade(price=1.0)] * 3, trade(time_at(days=1), price=3.0)]
    )
    kpis = dashboard.compute_kpis(rollups.daily_trades(trades))
    assert values(kpis, "tx_count", "day_count", "mean_of_daily_avg") == [(4, 2, 2.0)]


def test_top_countries_break_rounded_notional_ties_by_country_code(spark):
    notionals = {1: 5.001, 2: 5.002, 3: None, 4: 6.0}
    trades = make_dataframe(
        spark, "trades", [trade(user_id=u, notional=n) for u, n in notionals.items()]
    )
    registry = make_dataframe(
        spark, "user_registry", users(XA=[1], XB=[2], XC=[3], XD=[4])
    )
    top_countries = dashboard.get_top_countries(
        rollups.daily_trades_by_country(trades, registry), 3
    )
    assert values(top_countries, "position", "country_code") == [
        (1, "XD"),
        (2, "XA"),
        (3, "XB"),
    ]


@pytest.mark.parametrize("count", [4, 31])
def test_rejects_out_of_range_top_countries(count):
    with pytest.raises(ValueError, match="from 5 to 30"):
        Filters(top_countries=count)
