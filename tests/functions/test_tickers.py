"""Test price extraction and parse errors using synthetic exchange responses."""

import pytest

from tapelake.operators.polls import parse_polls
from tapelake.schemas import PARSED_RESPONSE_FIELDS
from tests.support import make_dataframe, poll, values

VALID_PRICE_CASES = [
    ("binance", '{"lastPrice":"0.25"}', 0.25),
    ("binance", '{"lastPrice":" 2.5e-1 "}', 0.25),
    ("binance", '{"lastPrice":0.25}', 0.25),
    ("binance", '{"lastPrice":true}', 1.0),
    ("binance", '{"lastPrice":"true"}', None),
    ("binance", '{"lastPrice":["0.25"]}', None),
    ("binance", '{"error":["down"]}', None),
    ("kraken", '{"error":[],"result":{"P":{"c":["0.25","1"]}}}', 0.25),
    ("kraken", '{"error":[],"result":{"ZZ":{"c":["1"]},"AA":{"c":["2"]}}}', 1.0),
    ("kraken", '{"error":"text","result":{"P":{"c":[3]}}}', 3.0),
    ("kraken", '{"result":{"P":{"c":["x"]}}}', None),
    ("kraken", '{"result":{"P":{"c":[null]}}}', None),
    ("okx", '{"data":[{"last":"0.25"},{"last":"9"}]}', 0.25),
    ("okx", '{"data":[{}]}', None),
    ("bybit", '{"result":{"list":[{"lastPrice":"0.25"}]}}', 0.25),
]
PARSE_ERROR_CASES = [
    ("Kraken", "{}", "unknown_exchange"),
    ("other", "[", "unknown_exchange"),
    ("binance", None, "payload_not_dict"),
    ("binance", '[{"lastPrice":"1"}]', "payload_not_dict"),
    ("okx", '{"data":[{"last":"1"}]} trailing', "payload_not_dict"),
    ("kraken", '{"error":["E1","E2"],"result":{"P":{"c":["1"]}}}', "kraken_error='E1'"),
    ("kraken", '{"error":[5]}', "kraken_error=5"),
    ("kraken", '{"error":[true]}', "kraken_error=True"),
    ("kraken", '{"error":[null]}', "kraken_error=None"),
    ("kraken", '{"error":[],"result":{}}', "kraken_missing_result"),
    ("kraken", '{"error":"timed out","exchange":"kraken"}', "kraken_missing_result"),
    ("kraken", '{"result":{"Z":5,"A":{"c":["1"]}}}', "kraken_ticker_not_dict"),
    ("kraken", '{"result":{"P":null}}', "kraken_ticker_not_dict"),
    ("kraken", '{"result":{"P":{"c":[]}}}', "kraken_missing_close"),
    ("kraken", '{"result":{"P":{"c":"0.25"}}}', "kraken_missing_close"),
    ("okx", '{"data":[]}', "okx_missing_data"),
    ("okx", '{"data":{"last":"1"}}', "okx_missing_data"),
    ("okx", '{"data":[null]}', "okx_data0_not_dict"),
    ("bybit", '{"result":[]}', "bybit_missing_result"),
    ("bybit", '{"result":{}}', "bybit_missing_list"),
    ("bybit", '{"result":{"list":[5]}}', "bybit_list0_not_dict"),
]


@pytest.fixture(scope="module")
def readings(spark):
    responses = [
        (exchange, payload)
        for exchange, payload, _ in VALID_PRICE_CASES + PARSE_ERROR_CASES
    ]
    polls_df = make_dataframe(
        spark,
        "exchange_polls",
        [poll(n, *response) for n, response in enumerate(responses)],
    )
    return {
        responses[n]: parsed
        for n, *parsed in values(
            parse_polls(polls_df), "poll_id", *PARSED_RESPONSE_FIELDS
        )
    }


@pytest.mark.parametrize(("exchange", "payload", "price"), VALID_PRICE_CASES)
def test_well_formed_response_returns_quote_without_error(
    readings, exchange, payload, price
):
    quote_symbol = "USD" if exchange == "kraken" else "USDT"
    assert readings[exchange, payload] == [price, quote_symbol, None]


@pytest.mark.parametrize(("exchange", "payload", "error"), PARSE_ERROR_CASES)
def test_invalid_response_returns_only_first_error(readings, exchange, payload, error):
    assert readings[exchange, payload] == [None, None, error]
