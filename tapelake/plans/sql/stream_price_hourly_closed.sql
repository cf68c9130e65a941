WITH on_time AS (
    SELECT * FROM price_ticks WHERE arrived_at BETWEEN event_ts AND event_ts + INTERVAL 2 HOUR
)
SELECT date_trunc('hour', event_ts) AS hour_ts, exchange, quote_symbol,
    avg(last_price) AS avg_price, min(last_price) AS min_price, max(last_price) AS max_price,
    count(*) AS tick_count
FROM on_time
WHERE hour_ts + INTERVAL 3 HOUR <= (SELECT max(event_ts) FROM on_time)
GROUP BY ALL
