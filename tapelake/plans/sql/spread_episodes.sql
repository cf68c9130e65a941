SELECT quote_symbol, min(minute_ts) AS first_minute, max(minute_ts) AS last_minute,
    count(*) AS minute_count, max(spread_ratio) AS peak_ratio,
    first(minute_ts ORDER BY spread_ratio DESC, minute_ts) AS peak_minute
FROM (
    SELECT *,
        minute_ts - to_minutes(row_number() OVER (PARTITION BY quote_symbol ORDER BY minute_ts))
            AS episode
    FROM {{cross_exchange_spread}}
    WHERE spread_ratio > 1.005::DOUBLE
)
GROUP BY quote_symbol, episode
HAVING minute_count >= 3
