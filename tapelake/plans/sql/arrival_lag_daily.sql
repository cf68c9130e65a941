WITH lags AS (
    SELECT source, event_ts, (epoch_us(arrived_at) - epoch_us(event_ts)) / 1e6 AS lag
    FROM (
        SELECT 'trades' AS source, event_ts, arrived_at FROM trades
        UNION ALL
        SELECT 'price_ticks', event_ts, arrived_at FROM price_ticks
    )
)
SELECT source, event_ts::DATE::TIMESTAMP AS day_ts, count(*) AS row_count,
    count(*) FILTER (lag < 0) AS early_count, count(*) FILTER (lag > 7200) AS late_count,
    list_sort(list(lag))[(50 * count(*) + 99) // 100] AS p50_lag,
    list_sort(list(lag))[(99 * count(*) + 99) // 100] AS p99_lag,
    max(lag) AS max_lag
FROM lags
GROUP BY ALL
