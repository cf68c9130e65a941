WITH paths(exchange, bid_path, ask_path) AS (
    VALUES ('binance', '$.bidPrice', '$.askPrice'), ('kraken', '$.b[0]', '$.a[0]'),
        ('okx', '$.bidPx', '$.askPx'), ('bybit', '$.bid1Price', '$.ask1Price')
), books AS (
    SELECT exchange, polled_at,
        TRY_CAST(json_extract_string(ticker, bid_path) AS DOUBLE) AS bid,
        TRY_CAST(json_extract_string(ticker, ask_path) AS DOUBLE) AS ask
    FROM {{poll_readings}} JOIN paths USING (exchange)
    WHERE fetch_ok
)
SELECT exchange, date_trunc('hour', polled_at) AS hour_ts, count(*) AS quote_count,
    count(*) FILTER (bid > ask) AS crossed_count,
    avg(20000 * (ask - bid) / (ask + bid)) FILTER (bid <= ask) AS avg_spread_bps,
    max(20000 * (ask - bid) / (ask + bid)) FILTER (bid <= ask) AS max_spread_bps
FROM books
WHERE isfinite(bid) AND isfinite(ask) AND bid > 0 AND ask > 0
GROUP BY ALL
