SELECT hour_ts, total_volume, avg_price, turnover / total_volume AS vwap,
    sum(turnover) OVER so_far / sum(total_volume) OVER so_far AS day_vwap
FROM (
    SELECT date_trunc('hour', event_ts) AS hour_ts, sum(volume) AS total_volume,
        avg(price) AS avg_price, sum(price * volume) AS turnover
    FROM trades
    WHERE isfinite(price) AND isfinite(volume) AND price > 0 AND volume > 0
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY hour_ts::DATE ORDER BY hour_ts)
