SELECT output_name, event_ts::DATE::TIMESTAMP AS day_ts, count(*) AS row_count,
    avg(price) AS avg_price, max(event_ts) AS last_event_ts
FROM (
    SELECT 'silver_trades' AS output_name, event_ts, price FROM {{silver_trades_job}}
    UNION ALL
    SELECT unnest(['silver_ticks', 'tick_export']), event_ts, last_price FROM {{silver_ticks_job}}
)
GROUP BY ALL
