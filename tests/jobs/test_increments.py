"""Test that incremental gold matches a full rebuild and applies each increment exactly once."""

import pytest

from tapelake.jobs import bronze, gold, increments, silver
from tapelake.jobs.increments import RunningTotals
from tests.support import (
    time_at,
    make_dataframe,
    make_landing_file,
    tick_json,
    trade,
    make_trade_json,
    users,
    values,
)


@pytest.fixture
def registry(spark):
    return make_dataframe(spark, "user_registry", users(XA=[1]))


@pytest.fixture
def deliver(spark, lake):
    def ingest(**contents):
        files = [
            make_landing_file(f"tok_{name}.json", text)
            for name, text in contents.items()
        ]
        bronze.ingest(lake, make_dataframe(spark, "landing_files", files))

    return ingest


def test_increment_is_idempotent_and_rewrites_only_affected_partitions(spark, lake):
    increments.add_trades(
        lake, make_dataframe(spark, "trades", [trade(), trade(time_at(days=40))]), 0
    )
    hourly_totals = increments.running_hourly(lake)
    unaffected_files = hourly_totals.table.read({"month=2026-02"}).inputFiles()
    late_trades_df = make_dataframe(spark, "trades", [trade(price=3.0)])
    assert [increments.add_trades(lake, late_trades_df, 1).rows for _ in range(2)] == [
        1,
        0,
    ]
    metrics = values(
        hourly_totals.figures(), "hour_ts", "avg_price", "tx_count", "last_increment"
    )
    assert metrics == [(time_at(), 2.0, 2, 1), (time_at(days=40), 1.0, 1, 0)]
    assert len(unaffected_files) == 1 and set(unaffected_files) < set(
        hourly_totals.table.read().inputFiles()
    )


def test_new_files_update_imputed_prices_for_earlier_days(lake, registry, deliver):
    def refresh_and_get_daily_prices():
        increments.refresh_incrementally(lake, registry)
        daily_rows = values(lake.gold("country_daily").read(), "day_ts", "avg_price")
        return [price for _, price in daily_rows]

    later_ts = "2026-03-01T00:00:00.000Z"
    deliver(unpriced=make_trade_json(price=None))
    assert refresh_and_get_daily_prices() == []
    deliver(cheap=make_trade_json(price=2, event_ts=later_ts))
    assert refresh_and_get_daily_prices() == [2.0, 2.0]
    deliver(no_trade=make_trade_json(price=6, transaction_id=None))
    assert refresh_and_get_daily_prices() == [4.0, 2.0]


def test_reads_only_new_files_even_after_compaction(lake, registry, deliver):
    deliver(first=make_trade_json())
    increments.refresh_incrementally(lake, registry)
    high_water_mark = lake.bronze.last_ingest_number()
    deliver(second=make_trade_json())
    assert len(lake.bronze.ingested_after(high_water_mark).inputFiles()) == 1
    bronze.compact(lake)
    for _ in range(2):
        increments.refresh_incrementally(lake, registry)
        assert values(lake.gold("hourly").read(), "tx_count") == [2]


def test_interruption_between_trade_and_price_totals_does_not_double_count(
    lake, registry, deliver, monkeypatch
):
    original_add = RunningTotals.add

    def interrupt_add(totals, *args):
        if totals.table.path.endswith("price_totals"):
            raise InterruptedError
        return original_add(totals, *args)

    deliver(a=make_trade_json(), b=tick_json())
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(RunningTotals, "add", interrupt_add)
        increments.refresh_incrementally(lake, registry)
    deliver(c=make_trade_json(), d=tick_json())
    increments.refresh_incrementally(lake, registry)
    assert values(lake.gold("daily").read(), "tx_count") == [2]
    assert values(lake.gold("price_daily").read(), "tick_count") == [2]


def test_incremental_refresh_matches_full_rebuild_after_registry_changes(
    spark, lake, registry, deliver
):
    def collect_published_tables():
        return {
            name: values(df) for name, df in gold.read_published_tables(lake).items()
        }

    later_ts = "2026-03-01T00:00:00.000Z"
    deliver(
        a=make_trade_json(), b=make_trade_json(user_id=2, price=None), c=tick_json()
    )
    increments.refresh_incrementally(lake, registry)
    deliver(d=make_trade_json(user_id=3, price=3.0, event_ts=later_ts))
    updated_registry_df = make_dataframe(
        spark, "user_registry", users(XB=[1, 2], XC=[3])
    )
    silver.refresh(lake)
    gold.refresh_from_silver(lake, updated_registry_df)
    rebuilt_tables = collect_published_tables()
    increments.refresh_incrementally(lake, updated_registry_df)
    assert collect_published_tables() == rebuilt_tables and len(rebuilt_tables) == 5
    country_metrics = values(
        lake.gold("country_daily").read(), "country_code", "avg_price", "tx_count"
    )
    assert country_metrics == [("XB", 1.5, 2), ("XC", 3.0, 1)]
