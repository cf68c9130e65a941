"""Test query edge cases on small synthetic datasets against hand-calculated results."""

import math
from datetime import date
from hashlib import sha256
from itertools import accumulate

import pytest

from tapelake.operators.smoothing import exponential_moving_averages
from tapelake.plans.catalog import all_plans
from tests import support
from tests.support import (
    time_at,
    bronze_files,
    poll,
    tick,
    tick_json,
    trade,
    make_trade_json,
    make_user_update,
    users,
)

SERIES_KEY = ("kraken", "USD")
DAY = time_at(hours=-12)
NEXT_DAY = time_at(hours=12)
DATE = date(2026, 1, 2)


def time_at_minute(minute, microseconds=0):
    return time_at(minutes=minute, microseconds=microseconds)


def ticks(prices_by_minute, **overrides):
    return [
        tick(time_at_minute(minute), float(price), **overrides)
        for minute, price in prices_by_minute
    ]


@pytest.fixture
def gives(spark, tmp_path_factory):
    def assert_query_result(query_name, expected, where="true", **tables):
        data_dir = support.write_tables(tmp_path_factory.mktemp("example"), **tables)
        actual_df = all_plans()[query_name](spark, data_dir).filter(where)
        support.assert_same_rows(actual_df.collect(), expected)

    return assert_query_result


def test_candles_and_chart_points_break_ties_by_price_and_time(gives):
    rows = ticks([(0, 3), (0, 2), (1, 9), (2, 9), (3, 5), (4, 1), (4, 4), (5, 7)])
    candles = [
        (time_at_minute(0), 2.0, 9.0, 1.0, 4.0, 7),
        (time_at_minute(5), 7.0, 7.0, 7.0, 7.0, 1),
    ]
    gives(
        "price_candles", [SERIES_KEY + candle for candle in candles], price_ticks=rows
    )
    points = [(0, 2.0), (1, 9.0), (4, 1.0), (5, 7.0)]
    gives(
        "price_chart_points",
        [(*SERIES_KEY, time_at_minute(m), p) for m, p in points],
        price_ticks=rows,
    )


def test_twap_carries_price_up_to_five_minutes_across_hour_boundary(gives):
    expected = [
        (*SERIES_KEY, time_at(), 420.0, 3.0),
        (*SERIES_KEY, time_at(hours=1), 180.0, 8.0),
    ]
    gives("price_twap_hourly", expected, price_ticks=ticks([(0, 1), (58, 2), (58, 8)]))


def test_minute_grid_forward_fills_price_for_exactly_fifteen_minutes(gives):
    expected = [
        (*SERIES_KEY, time_at_minute(m), time_at_minute(0), 1.0) for m in range(16)
    ]
    expected += [
        (*SERIES_KEY, time_at_minute(m), time_at_minute(30, 1), 2.0)
        for m in range(31, 46)
    ]
    gives(
        "price_minute_grid",
        expected,
        price_ticks=[tick(), tick(time_at_minute(30, 1), 2.0)],
    )


def test_rolling_price_band_includes_two_hour_boundary(gives):
    rows = [*ticks([(0, 1), (120, 3)]), tick(time_at_minute(120, 1), 5.0)]
    bands = [
        (time_at_minute(0), 1.0, 1.0, 1.0, 1),
        (time_at_minute(120), 2.0, 1.0, 3.0, 2),
    ]
    bands.append((time_at_minute(120, 1), 4.0, 3.0, 5.0, 2))
    gives("rolling_price_band", [SERIES_KEY + band for band in bands], price_ticks=rows)


def test_ema_continues_across_gaps_and_day_boundaries(gives):
    expected = [
        (*SERIES_KEY, time_at_minute(0), 1.0, 1.0, 1.0),
        (*SERIES_KEY, time_at_minute(3000), 352.0, 55.0, 27.0),
    ]
    gives("price_ema", expected, price_ticks=ticks([(0, 1), (3000, 5), (3000, 352)]))


def test_ema_recovers_from_extreme_outlier_for_any_span(spark):
    closes = [1e300 if minute == 700 else 1.0 + minute % 7 for minute in range(6000)]
    ticks_df = support.make_dataframe(spark, "price_ticks", ticks(enumerate(closes)))
    actual_rows = (
        exponential_moving_averages(ticks_df, (1, 2, 26)).orderBy("minute_ts").collect()
    )
    for span, alpha in ((1, 1), (2, 2 / 3), (26, 2 / 27)):
        expected = accumulate(
            closes, lambda ema, close: alpha * close + (1 - alpha) * ema
        )
        assert [row[f"ema_{span}"] for row in actual_rows] == pytest.approx(
            list(expected), rel=1e-9
        )


def test_realized_volatility_uses_median_prices_and_resets_daily(gives):
    rows = ticks([(0, 1), (1, 3), (30, 4), (35, 1), (1440, 9)])
    expected = [(*SERIES_KEY, DAY, 2, math.sqrt(5) * math.log(2), math.log(4))]
    gives("realized_volatility_daily", expected, price_ticks=rows)


def test_drawdown_is_measured_from_earliest_all_time_peak(gives):
    rows = ticks([(0, 8), (5, 8), (1440, 2), (1445, 2)] * 3 + [(1450, 1)] * 2)
    drawdowns = [
        (DAY, time_at(), 8.0, time_at(), 8.0, 1.0),
        (NEXT_DAY, time_at(), 8.0, time_at_minute(1440), 2.0, 0.25),
    ]
    gives(
        "max_drawdown",
        [SERIES_KEY + drawdown for drawdown in drawdowns],
        price_ticks=rows,
    )


def test_cross_exchange_spread_breaks_ties_by_exchange_name(gives):
    rows = [
        tick(last_price=price, exchange=name)
        for name, price in zip("badc", (1, 1, 3, 3))
    ]
    expected = [("USD", time_at(), 4, 2.0, "a", 1.0, "c", 3.0, 3.0)]
    gives("cross_exchange_spread", expected, price_ticks=rows)


def test_spread_episode_spans_midnight_but_ends_at_missing_minute(gives):
    high_prices = [(719, 2), (720, 3), (721, 3), (723, 2), (724, 2)]
    rows = ticks(high_prices) + ticks(
        [(minute, 1) for minute, _ in high_prices], exchange="okx"
    )
    expected = [("USD", time_at_minute(719), time_at_minute(721), 3, 3.0, NEXT_DAY)]
    gives("spread_episodes", expected, price_ticks=rows)


def test_quote_basis_requires_both_quotes_in_same_minute(gives):
    rows = ticks([(0, 1), (0, 3), (1, 8), (2, 5)]) + ticks(
        [(0, 2), (1, 2)], quote_symbol="USDT"
    )
    gives("quote_basis_hourly", [(time_at(), 2, 2.5, 1.0, 4.0)], price_ticks=rows)


def test_lagging_exchange_is_perfectly_correlated_at_matching_lag(gives):
    prices = [100, 101, 100, 100.5]
    rows = ticks(enumerate(prices)) + ticks(enumerate(prices, start=2), exchange="okx")
    expected = [("kraken", "okx", 1, 2, None), ("kraken", "okx", 2, 3, 1.0)]
    gives("exchange_lead_lag", expected, "lag_minutes IN (1, 2)", price_ticks=rows)


def test_tick_gaps_exclude_intervals_of_exactly_five_minutes(gives):
    rows = [*ticks([(0, 1), (5, 1)]), tick(time_at_minute(10, 1)), tick(exchange="okx")]
    expected = [("kraken", time_at_minute(5), time_at_minute(10, 1), 300.000001, False)]
    expected.append(("okx", time_at(), time_at_minute(10, 1), 600.000001, True))
    gives("tick_gaps", expected, price_ticks=rows)


def test_frozen_price_run_allows_gaps_up_to_five_minutes(gives):
    rows = [
        *ticks([(0, 2), (1, 2), (2, 2), (2, 1), (3, 2), (8, 2)]),
        tick(time_at_minute(13, 1), 2.0),
    ]
    gives(
        "frozen_price_runs",
        [("kraken", time_at(), time_at_minute(8), 2.0, 5)],
        price_ticks=rows,
    )


def test_spike_detection_requires_at_least_three_ticks_per_group(gives):
    rows = ticks([(0, 100), (1, 100), (2, 102), (3, 103), (4, 0), (5, 1), (6, 9)])
    expected = [
        (*SERIES_KEY, time_at_minute(3), 103.0, 100.0, 1.03),
        (*SERIES_KEY, time_at_minute(4), 0.0, 100.0, 0.0),
    ]
    gives("price_spikes", expected, price_ticks=rows)


def test_slippage_uses_market_prices_up_to_two_hours_old(gives):
    trade_times = [time_at_minute(0, -1), time_at_minute(120), time_at_minute(120, 1)]
    market_matches = [(None, None, None), (time_at(), 4.0, 0.25), (None, None, None)]
    expected = [
        ("t", ts, 1.0, *market) for ts, market in zip(trade_times, market_matches)
    ]
    gives(
        "trade_slippage",
        expected,
        trades=map(trade, trade_times),
        price_ticks=ticks([(0, 2), (0, 4)]),
    )


def test_vwap_weights_by_volume_and_accumulates_intraday(gives):
    rows = [
        trade(price=1.0, volume=3.0),
        trade(price=5.0, volume=1.0),
        trade(volume=0.0),
    ]
    rows.append(trade(time_at_minute(60), price=6.0, volume=4.0))
    expected = [
        (time_at(), 4.0, 3.0, 2.0, 2.0),
        (time_at_minute(60), 4.0, 6.0, 6.0, 4.0),
    ]
    gives("trade_vwap_hourly", expected, trades=rows)


def test_iterative_clipping_removes_extreme_and_masked_outliers(gives):
    rows = [trade(price=price) for price in [0.9, 1.1] * 49 + [50.0, 1e200]]
    gives("robust_price_daily", [(DAY, 100, 1e198, 98, 1.0, 2)], trades=rows)


def test_sessions_allow_thirty_minute_gap_and_rolling_totals_exclude_day_old_trades(
    gives,
):
    rows = [
        trade(),
        trade(time_at_minute(30)),
        trade(time_at_minute(60, 1)),
        trade(time_at_minute(1440)),
    ]
    sessions = [
        (time_at(), time_at_minute(30), 2, 4.0, 4.0),
        (time_at_minute(60, 1), time_at_minute(60, 1), 1, 2.0, 2.0),
    ]
    sessions.append((time_at_minute(1440), time_at_minute(1440), 1, 2.0, 2.0))
    gives("user_sessions", [(1, *session) for session in sessions], trades=rows)
    final_totals = ("t", 1, time_at_minute(1440), 4, 8.0, 8.0, 3, 6.0)
    gives("user_running_totals", [final_totals], "running_count = 4", trades=rows)


def test_cohorts_start_on_monday(gives):
    rows = [
        trade(),
        trade(time_at(hours=59), user_id=2),
        trade(time_at(hours=60), user_id=2),
    ]
    monday = date(2025, 12, 29)
    gives(
        "user_cohort_retention",
        [(monday, 0, 2, 2, 1.0), (monday, 1, 1, 2, 0.5)],
        trades=rows,
    )


def test_country_change_is_effective_from_update_timestamp(gives):
    tables = {
        "user_registry": users(XA=[1]),
        "user_updates": [
            make_user_update(1, 1, "XC"),
            make_user_update(2, 1, "XB"),
            make_user_update(3, 1, "XB", time_at_minute(9)),
        ],
        "trades": [
            trade(time_at_minute(0, -1)),
            trade(),
            trade(user_id=7),
            trade(user_id=None),
        ],
    }
    history = [
        (1, 1, "XA", None, time_at(), False),
        (1, 2, "XB", time_at(), None, True),
    ]
    gives("user_country_history", history, **tables)
    expected = [(DAY, code, 1.0, 2.0, 2.0, 1) for code in ("XA", "XB")]
    gives("trades_country_asof_daily", expected, **tables)
    coverage = [("registered", 2, 1, 4.0, 0.5), ("unregistered", 1, 1, 2.0, 0.25)]
    coverage.append(("no_user", 1, 0, 2.0, 0.25))
    gives("country_coverage_daily", [(DAY, *row) for row in coverage], **tables)


def test_top_users_tie_at_cent_precision_and_audit_suggests_valid_country_code(gives):
    rows = [trade(), trade(user_id=2, notional=2.004), trade(user_id=3)]
    tables = {"trades": rows, "user_registry": users(XA=[1, 2], xa=[3, 4])}
    expected = [("XA", 1, 1, 2.0, 1, 2 / 4.004), ("XA", 2, 2, 2.004, 1, 2.004 / 4.004)]
    gives("top_users_per_country", expected, "country_code = 'XA'", **tables)
    gives("country_code_audit", [("xa", 2, 1, 2.0, "XA")], **tables)


def test_arrivals_are_late_after_two_hours_and_trigger_restatement_from_1am(gives):
    rows = [trade(arrived_at=time_at_minute(lag)) for lag in (-1, 0, 120)]
    rows.append(trade(arrived_at=time_at(hours=13), price=5.0))
    gives(
        "arrival_lag_daily",
        [("trades", DAY, 4, 1, 1, 0.0, 46800.0, 46800.0)],
        trades=rows,
    )
    gives(
        "gold_restatements",
        [(DAY, 3, 4, 1.0, 2.0, 6.0, 8.0, time_at(hours=13))],
        trades=rows,
    )
    gives(
        "trade_amendments",
        [("t", 4, time_at_minute(-1), time_at(hours=13), "price")],
        trades=rows,
    )


def test_notional_check_allows_one_cent_tolerance_and_rounds_half_up(gives):
    rows = [
        trade(price=2.675, volume=1.0, notional=notional)
        for notional in (2.67, 2.66, None)
    ]
    violations = [(2.66, 2.68, "mismatch"), (None, 2.68, "missing")]
    gives(
        "notional_check",
        [("t", time_at(), 2.675, 1.0, *row) for row in violations],
        trades=rows,
    )


def test_schema_discovery_counts_files_not_values(gives):
    files = bronze_files('{"a":[{"b":1},{"b":2},{}]}', '{"a":"1"}', "[1]")
    fields = [("a", "array"), ("a", "string"), ("a[]", "object"), ("a[].b", "number")]
    expected = [(None, *field, 1, DATE, DATE) for field in fields]
    gives("bronze_schema_discovery", expected, bronze_files=files)


def test_bronze_audits_report_expected_findings(gives):
    response = {"result": {"P": {"c": ["0.250"]}}}
    next_day_ts = "2026-01-02T23:30:00.0-01"
    tick_payloads = [
        tick_json(0.25, response=response),
        tick_json(0.5, response=response),
    ]
    files = bronze_files(
        *tick_payloads,
        make_trade_json(price=None, event_ts=next_day_ts),
        *['{"price":4}'] * 2,
    )
    paths = [file["file_path"] for file in files]
    digest = sha256(b'{"price":4}').hexdigest()
    expected_by_query = {
        "envelope_replay_audit": (
            paths[1],
            "kraken",
            0.5,
            "USD",
            None,
            0.25,
            "USD",
            None,
        ),
        "bronze_partition_audit": (paths[2], DATE, date(2026, 1, 3), "event_ts"),
        "bronze_repeated_files": (digest, 2, paths[3], time_at(), time_at()),
        "bronze_yield_daily": (DATE, 5, 1, 2, 0, 2, 1),
        "imputation_impact_daily": (NEXT_DAY, 1, 1, 4.0, None, 4.0),
    }
    for query_name, row in expected_by_query.items():
        gives(query_name, [row], bronze_files=files)


def test_stuck_files_report_first_matching_rejection_reason(gives):
    cases = [("a.json", "{", 1, "other_name"), ("tok_1.json", None, None, "unreadable")]
    cases += [
        ("tok_2.json", " \n", 2, "empty"),
        ("tok_3.json", "{}{}", 4, "invalid_json"),
    ]
    files = [
        support.make_landing_file(*case[:2]) for case in [*cases, ("tok_4.json", "7")]
    ]
    expected = [(name, time_at(), size, reason) for name, _, size, reason in cases]
    gives("landing_stuck_files", expected, landing_files=files)


def test_feed_checks_report_spreads_errors_and_polling_stats(gives):
    rows = [poll(0, payload='{"bidPrice":" 1 ","askPrice":3,"lastPrice":2}')]
    rows += [
        poll(2, payload='{"bidPrice":3,"askPrice":1}'),
        poll(30, fetch_ok=False, iteration=4),
    ]
    gives(
        "bid_ask_spread_hourly",
        [("binance", time_at(), 2, 1, 1e4, 1e4)],
        exchange_polls=rows,
    )
    outcomes = [
        (DAY, "binance", outcome, 1, 1, 1 / 3)
        for outcome in ("ok", "no_price", "fetch_failed")
    ]
    gives("feed_errors_daily", outcomes, exchange_polls=rows)
    polling_stats = (1, time_at(), time_at(seconds=30), 2, 2, 3, 1, 10.0, 2.0)
    gives("collector_paces", [polling_stats], exchange_polls=rows)
