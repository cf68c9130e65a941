SELECT *
FROM {{trades_hourly}}
JOIN (
    SELECT date_trunc('hour', event_ts) AS hour_ts,
        max((arrived_at >= '2026-01-17')::INT + (arrived_at >= '2026-01-18')::INT) AS last_increment
    FROM trades
    GROUP BY ALL
) USING (hour_ts)
