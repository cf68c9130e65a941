WITH periods AS (
    SELECT exchange, quote_symbol, time_bucket(INTERVAL 5 MINUTE, event_ts) AS period_ts,
        event_ts::DATE::TIMESTAMP AS day_ts, median(last_price) AS price
    FROM {{priced_ticks}}
    GROUP BY ALL
), changes AS (
    SELECT *, ln(price / lag(price) OVER (
        PARTITION BY exchange, quote_symbol, day_ts ORDER BY period_ts
    )) AS change
    FROM periods
)
SELECT exchange, quote_symbol, day_ts, count(*) AS return_count,
    sqrt(sum(change * change)) AS volatility, max(abs(change)) AS max_abs_return
FROM changes
WHERE change IS NOT NULL
GROUP BY ALL
