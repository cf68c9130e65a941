"""Tests for the silver-layer cleaning rules, using synthetic records."""

import json

import pytest

from tapelake.operators import cleaning
from tapelake.operators.records import parse_records
from tapelake.schemas import TICK_FIELDS, TRADE_FIELDS
from tests.support import (
    bronze_files,
    make_dataframe,
    tick_json,
    make_trade_json,
    values,
)


@pytest.fixture
def records(spark):
    def make_records(*contents, member_names=None):
        files = make_dataframe(spark, "bronze_files", bronze_files(*contents))
        return parse_records(files, (*TRADE_FIELDS, *TICK_FIELDS), member_names)

    return make_records


def test_imputes_missing_or_mistyped_price_with_mean_and_preserves_notional(records):
    parsed = records(
        *(make_trade_json(price=price, notional=7) for price in (1, None, "9", 3))
    )
    expected = [(price, 7.0) for price in (1.0, 2.0, 2.0, 3.0)]
    assert values(cleaning.clean_trades(parsed), "price", "notional") == expected


def test_mean_price_includes_rejected_trades_and_excludes_ticks(records):
    invalid_trades = [
        make_trade_json(price=4, transaction_id=None),
        make_trade_json(price=8, event_ts="soon"),
    ]
    parsed = records(make_trade_json(price=None), *invalid_trades, tick_json(100))
    assert values(cleaning.clean_trades(parsed), "price") == [6.0]


def test_returns_no_trades_when_all_prices_are_null(records):
    assert cleaning.clean_trades(records(make_trade_json(price=None))).collect() == []


def test_keeps_duplicates_empty_ids_and_multiline_json(records):
    multiline_json = json.dumps(
        json.loads(make_trade_json(transaction_id="")), indent=2
    )
    parsed = records(make_trade_json(), make_trade_json(), multiline_json)
    assert values(cleaning.clean_trades(parsed), "transaction_id") == ["", "t", "t"]


def test_non_int64_user_id_becomes_null(records):
    parsed = records(
        *(
            make_trade_json(user_id=user_id)
            for user_id in (2**63 - 1, 2**63, 7.0, "7", True)
        )
    )
    assert values(cleaning.clean_trades(parsed), "user_id") == [*[None] * 4, 2**63 - 1]


def test_tick_price_accepts_numeric_strings(records):
    parsed = records(*map(tick_json, (0.25, "0.5", -1, True, "n/a", None)))
    assert values(cleaning.clean_ticks(parsed), "last_price") == [-1.0, 0.25, 0.5]


def test_rejected_files_report_first_matching_reason(records):
    expected = {
        "[]": ("other", "not_object"),
        make_trade_json(transaction_id=None, event_ts=None): ("trade", "no_id"),
        make_trade_json(event_ts="2026-01-02T12:00:00Z"): ("trade", "bad_time"),
        tick_json(event_ts=None, exchange=None): ("tick", "bad_time"),
        tick_json(None, exchange=None): ("tick", "no_exchange"),
        tick_json(parsed={"parse_error": ""}): ("tick", "parse_error"),
        tick_json(parsed=[1]): ("tick", "no_price"),
    }
    rejected = cleaning.get_rejected_files(
        records(*expected, make_trade_json(price=None), tick_json())
    )
    actual = values(rejected, "content", "record_kind", "reason")
    assert {content: (kind, reason) for content, kind, reason in actual} == expected


def test_json_field_names_can_be_remapped(records):
    parsed = records(
        make_trade_json(unit_price=5), member_names={"price": "unit_price"}
    )
    assert values(cleaning.clean_trades(parsed), "price") == [5.0]
    with pytest.raises(ValueError, match="no member cost"):
        records(member_names={"cost": "unit_price"})
