SELECT exchange, quote_symbol, event_ts, last_price,
    median(last_price) OVER period AS median_price, last_price / median_price AS price_ratio
FROM price_ticks
WHERE isfinite(last_price) AND quote_symbol IS NOT NULL
WINDOW period AS (PARTITION BY quote_symbol, time_bucket(INTERVAL 5 MINUTE, event_ts))
QUALIFY count(*) OVER period >= 3 AND median_price > 0
    AND price_ratio NOT BETWEEN 0.975::DOUBLE AND 1.025::DOUBLE
