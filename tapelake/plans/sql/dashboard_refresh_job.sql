WITH kpis AS (
    SELECT unnest(['tx_count', 'total_volume', 'total_notional', 'mean_of_daily_avg']) AS label,
        unnest(figures) AS value
    FROM (
        SELECT [
            count(*), coalesce(sum(volume), 0), coalesce(sum(notional), 0),
            (SELECT avg(avg_price) FROM {{trades_daily}})
        ] AS figures
        FROM trades
    )
), countries AS (
    SELECT country_code, coalesce(sum(notional), 0) AS total
    FROM trades JOIN user_registry USING (user_id)
    GROUP BY ALL
    ORDER BY round(total, 2) DESC, country_code
    LIMIT 10
)
SELECT 'exchange_daily' AS panel, exchange AS label, quote_symbol, day_ts AS ts, avg_price AS value
FROM {{price_daily}}
UNION ALL SELECT 'exchange_hourly', exchange, quote_symbol, hour_ts, avg_price FROM {{price_hourly}}
UNION ALL SELECT 'kpi', label, NULL, NULL, value FROM kpis
UNION ALL SELECT 'daily_price', NULL, NULL, day_ts, avg_price FROM {{trades_daily}}
UNION ALL SELECT 'daily_volume', NULL, NULL, day_ts, total_volume FROM {{trades_daily}}
UNION ALL SELECT 'top_country', country_code, NULL, NULL, total FROM countries
UNION ALL SELECT 'latest_price', exchange, NULL, event_ts, last_price
FROM {{latest_price_per_exchange}}
