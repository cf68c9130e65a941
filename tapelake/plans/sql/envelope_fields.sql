SELECT poll_id,
    'tok_api_' || exchange || strftime(polled_at, '_%Y%m%dT%H%M%S%fZ.json') AS file_name,
    exchange, url, strftime(polled_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS event_ts,
    last_price, quote_symbol, parse_error
FROM {{poll_readings}}
