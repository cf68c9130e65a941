SELECT quote_symbol, minute_ts, count(*) AS exchange_count, median(close_price) AS median_price,
    first(exchange ORDER BY close_price, exchange) AS low_exchange, min(close_price) AS low_price,
    first(exchange ORDER BY close_price DESC, exchange) AS high_exchange,
    max(close_price) AS high_price, max(close_price) / min(close_price) AS spread_ratio
FROM {{minute_closes}}
WHERE quote_symbol IS NOT NULL
GROUP BY ALL
HAVING exchange_count >= 2
