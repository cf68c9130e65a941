WITH marked AS (
    SELECT *,
        event_ts <= lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE
            AS continues
    FROM trades
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY user_id ORDER BY event_ts) AS session
    FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS tx_count,
    sum(volume) AS total_volume, sum(notional) AS total_notional
FROM numbered
GROUP BY user_id, session
