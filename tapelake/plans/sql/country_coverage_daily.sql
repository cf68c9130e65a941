SELECT *, tx_count / sum(tx_count) OVER (PARTITION BY day_ts) AS tx_share
FROM (
    SELECT event_ts::DATE::TIMESTAMP AS day_ts,
        CASE
            WHEN user_id IS NULL THEN 'no_user'
            WHEN country_code IS NULL THEN 'unregistered'
            ELSE 'registered'
        END AS coverage,
        count(*) AS tx_count, count(DISTINCT user_id) AS user_count, sum(notional) AS total_notional
    FROM trades LEFT JOIN user_registry USING (user_id)
    GROUP BY ALL
)
