SELECT *
FROM (
    SELECT 'hour' AS grain, * RENAME (hour_ts AS period_ts) FROM {{price_hourly}}
    UNION ALL
    SELECT 'day', * FROM {{price_daily}}
)
WHERE period_ts::DATE BETWEEN '2025-12-22' AND '2026-01-11' AND exchange IN ('binance', 'kraken')
