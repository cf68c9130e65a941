SELECT *, poll_count / sum(poll_count) OVER (PARTITION BY day_ts, exchange) AS share
FROM (
    SELECT polled_at::DATE::TIMESTAMP AS day_ts, exchange,
        CASE
            WHEN NOT fetch_ok THEN 'fetch_failed'
            WHEN starts_with(parse_error, 'kraken_error=') THEN 'kraken_error'
            WHEN parse_error IS NOT NULL THEN parse_error
            WHEN last_price IS NULL THEN 'no_price'
            ELSE 'ok'
        END AS outcome,
        count(*) AS poll_count, count(DISTINCT collector_id) AS collector_count
    FROM {{poll_readings}}
    GROUP BY ALL
)
