SELECT event_ts::DATE::TIMESTAMP AS day_ts, exchange, count(*) AS tick_count,
    avg(last_price) AS avg_price, rebuilt
FROM (
    SELECT event_ts, exchange, last_price, false AS rebuilt
    FROM price_ticks
    WHERE event_ts::DATE NOT BETWEEN '2025-12-29' AND '2026-01-04'
    UNION ALL
    SELECT event_ts, exchange, last_price, true
    FROM {{bronze_records}}
    WHERE is_tick AND event_ts::DATE BETWEEN '2025-12-29' AND '2026-01-04'
        AND folder_date BETWEEN '2025-12-29' AND '2026-01-04'
)
GROUP BY ALL
