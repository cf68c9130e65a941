"""Response formats of the four exchanges, and expressions that extract prices from them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapelake.functions.json_values import (
    object_entries,
    json_type,
    variant_at,
    text_at,
)
from tapelake.functions.numbers import numeric_text


@dataclass(frozen=True)
class ResponseFormat:
    """JSON paths to an exchange's ticker object and to the prices within that object.

    If ``keyed_by_market`` is set, ``ticker`` points to an object keyed by market, and its first
    entry in document order is the ticker.
    """

    quote_symbol: str
    ticker: str
    last: str
    bid: str
    ask: str
    keyed_by_market: bool = False


# Quote currency and field paths for each exchange's public ticker response.
RESPONSE_FORMATS = {
    "binance": ResponseFormat("USDT", "$", "$.lastPrice", "$.bidPrice", "$.askPrice"),
    "kraken": ResponseFormat(
        "USD", "$.result", "$.c[0]", "$.b[0]", "$.a[0]", keyed_by_market=True
    ),
    "okx": ResponseFormat("USDT", "$.data[0]", "$.last", "$.bidPx", "$.askPx"),
    "bybit": ResponseFormat(
        "USDT", "$.result.list[0]", "$.lastPrice", "$.bid1Price", "$.ask1Price"
    ),
}


def extract_ticker(exchange: Column, response: Column, response_text: Column) -> Column:
    """Extract the ticker from a parsed response, or return null if it is missing."""

    def extract(fmt: ResponseFormat) -> Column:
        if not fmt.keyed_by_market:
            return variant_at(response, fmt.ticker)
        # Variants sort their keys, so the first of several markets must be found in the raw text.
        markets = object_entries(response, fmt.ticker)
        first_key = F.get(
            F.json_object_keys(F.get_json_object(response_text, fmt.ticker)), 0
        )
        first_market = F.when(F.size(markets) > 1, F.try_element_at(markets, first_key))
        return first_market.otherwise(F.get(F.map_values(markets), 0))

    return _dispatch_by_exchange(exchange, extract)


def quote_symbol(exchange: Column) -> Column:
    """Return the exchange's quote currency for the asset."""
    return _dispatch_by_exchange(exchange, lambda fmt: F.lit(fmt.quote_symbol))


def raw_last_price(exchange: Column, ticker: Column) -> Column:
    """Return the ticker's last price field as a variant, regardless of its JSON type."""
    return _dispatch_by_exchange(exchange, lambda fmt: variant_at(ticker, fmt.last))


def parse_price(value: Column) -> Column:
    """Parse a price from a JSON number, numeric string or boolean (1 or 0), or return null."""
    boolean_price = F.when(json_type(value) == "boolean", value.cast("double"))
    return F.coalesce(numeric_text(value.cast("string")), boolean_price)


def bid_price(exchange: Column, ticker: Column) -> Column:
    """Parse the ticker's best bid from a number or numeric string."""
    return numeric_text(
        _dispatch_by_exchange(exchange, lambda fmt: text_at(ticker, fmt.bid))
    )


def ask_price(exchange: Column, ticker: Column) -> Column:
    """Parse the ticker's best ask from a number or numeric string."""
    return numeric_text(
        _dispatch_by_exchange(exchange, lambda fmt: text_at(ticker, fmt.ask))
    )


def parse_error(
    exchange: Column, response: Column, ticker: Column, last_price: Column
) -> Column:
    """Return a malformed response's error code, or null. An invalid price alone is not an error.

    A non-null ``raw_last_price`` implies a valid path to it, so the structure checks only apply to
    responses without one.
    """
    is_missing = ticker.isNull()
    is_not_object = object_entries(ticker).isNull()
    api_error = variant_at(response, "$.error[0]")
    # Error codes stored in envelopes. For each exchange, the first matching check is reported.
    checks_by_exchange = {
        "kraken": [
            (is_missing, "kraken_missing_result"),
            (is_not_object, "kraken_ticker_not_dict"),
            (last_price.isNull(), "kraken_missing_close"),
        ],
        "okx": [
            (is_missing, "okx_missing_data"),
            (is_not_object, "okx_data0_not_dict"),
        ],
        "bybit": [
            (object_entries(response, "$.result").isNull(), "bybit_missing_result"),
            (is_missing, "bybit_missing_list"),
            (is_not_object, "bybit_list0_not_dict"),
        ],
    }
    error = (
        F.when(~exchange.isin(*RESPONSE_FORMATS), "unknown_exchange")
        .when(
            (exchange == "kraken") & api_error.isNotNull(),
            F.concat(F.lit("kraken_error="), _format_error_value(api_error)),
        )
        .when(last_price.isNotNull(), None)
        .when(object_entries(response).isNull(), "payload_not_dict")
    )
    for name, checks in checks_by_exchange.items():
        for condition, code in checks:
            error = error.when((exchange == name) & condition, code)
    return error


def _format_error_value(value: Column) -> Column:
    """Format a JSON value for an error code, such as ``'text'``, ``5``, ``True`` or ``None``."""
    value_type = json_type(value)
    text = value.cast("string")
    return (
        F.when(value_type == "string", F.format_string("'%s'", text))
        .when(value_type == "boolean", F.initcap(text))
        .otherwise(F.coalesce(text, F.lit("None")))
    )


def _dispatch_by_exchange(
    exchange: Column, extract: Callable[[ResponseFormat], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(exchange == name, extract(fmt))
            for name, fmt in RESPONSE_FORMATS.items()
        )
    )
