SELECT event_ts::DATE::TIMESTAMP AS day_ts, exchange, quote_symbol,
    avg(last_price) AS avg_price, min(last_price) AS min_price, max(last_price) AS max_price,
    count(*) AS tick_count
FROM price_ticks
GROUP BY ALL
