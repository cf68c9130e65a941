"""Schemas for raw records and input tables. Timestamps are UTC, stored as ``timestamp_ntz``."""

ASSET_SYMBOL = "TOK"
TICK_SCHEMA_VERSION = "api_v1"

# Top-level fields of trade records and tick envelopes, with the types they are parsed as.
RECORD_FIELD_TYPES = {
    "transaction_id": "string",
    "user_id": "bigint",
    "asset_symbol": "string",
    "price": "double",
    "volume": "double",
    "notional": "double",
    "event_ts": "string",
    "schema_version": "string",
    "exchange": "string",
    "url": "string",
    "parsed": "struct<last_price: string, quote_symbol: string, parse_error: string>",
    "response": "variant",
}

# Fields a collector parses from an exchange response, stored in the envelope's "parsed" struct.
PARSED_RESPONSE_FIELDS = ("last_price", "quote_symbol", "parse_error")

# The columns of the two silver tables.
TRADE_FIELDS = (
    "transaction_id",
    "user_id",
    "asset_symbol",
    "price",
    "volume",
    "notional",
    "event_ts",
    "schema_version",
)
TICK_FIELDS = (
    "asset_symbol",
    "exchange",
    "url",
    "event_ts",
    *PARSED_RESPONSE_FIELDS,
    "schema_version",
)

# The key columns that identify a price series.
SERIES_KEYS = ("exchange", "quote_symbol")

INPUT_SCHEMAS = {
    "exchange_polls": (
        "poll_id bigint, collector_id bigint, iteration bigint, exchange string, url string, "
        "polled_at timestamp_ntz, fetch_ok boolean, payload string"
    ),
    "landing_files": "file_name string, modified_at timestamp_ntz, content string",
    "bronze_files": "file_path string, folder_date date, modified_at timestamp_ntz, content string",
    "trades": (
        "transaction_id string, user_id bigint, asset_symbol string, price double, volume double, "
        "notional double, event_ts timestamp_ntz, schema_version string, arrived_at timestamp_ntz"
    ),
    "price_ticks": (
        "exchange string, quote_symbol string, event_ts timestamp_ntz, last_price double, "
        "asset_symbol string, url string, arrived_at timestamp_ntz"
    ),
    "tick_exports": (
        "file_path string, exchange string, quote_symbol string, event_ts timestamp_ntz, "
        "last_price double"
    ),
    "user_registry": "user_id bigint, country_code string",
    "user_updates": (
        "update_id bigint, user_id bigint, country_code string, updated_at timestamp_ntz"
    ),
}
