SELECT poll_id, exchange, quote_symbol, date_trunc('millisecond', polled_at) AS event_ts, last_price
FROM {{poll_readings}}
WHERE last_price IS NOT NULL
