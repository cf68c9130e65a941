SELECT asset_symbol, exchange, url, event_ts, last_price, quote_symbol, parse_error, schema_version
FROM {{bronze_records}}
WHERE is_tick
