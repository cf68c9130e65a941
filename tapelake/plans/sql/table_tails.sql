WITH shown AS (
    SELECT table_name, period_ts AS ts, coalesce(country_code, exchange) AS label, quote_symbol,
        avg_price AS price, row_count
    FROM {{gold_refresh_job}}
    WHERE table_name = 'hourly'
        OR (table_name LIKE '%daily' AND period_ts::DATE BETWEEN '2025-12-22' AND '2026-01-11')
    UNION ALL
    SELECT 'ticks', event_ts, exchange, quote_symbol, last_price, 1
    FROM price_ticks
    WHERE event_ts >= (SELECT max(event_ts) - INTERVAL 2 HOUR FROM price_ticks)
)
SELECT table_name,
    (count(*) OVER (PARTITION BY table_name) + 1 - row_number() OVER (
        PARTITION BY table_name ORDER BY ts, label NULLS LAST, quote_symbol NULLS LAST, price
    ))::INT AS position,
    ts, label, quote_symbol, price, row_count
FROM shown
QUALIFY position <= 25
