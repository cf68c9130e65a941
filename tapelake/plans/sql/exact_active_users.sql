WITH active AS (
    SELECT event_ts::DATE::TIMESTAMP AS active_on, user_id FROM trades WHERE user_id IS NOT NULL
)
SELECT day_ts, count(*) FILTER (active_on = day_ts) AS tx_count,
    count(DISTINCT user_id) FILTER (active_on = day_ts) AS users_1d,
    count(DISTINCT user_id) FILTER (active_on >= day_ts - INTERVAL 6 DAY) AS users_7d,
    count(DISTINCT user_id) AS users_total
FROM (SELECT DISTINCT active_on AS day_ts FROM active) JOIN active ON active_on <= day_ts
GROUP BY ALL
