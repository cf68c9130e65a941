SELECT date_trunc('hour', minute_ts) AS hour_ts, count(*) AS minute_count, avg(rate) AS avg_rate,
    min(rate) AS min_rate, max(rate) AS max_rate
FROM (
    SELECT date_trunc('minute', event_ts) AS minute_ts,
        median(last_price) FILTER (quote_symbol = 'USD')
            / median(last_price) FILTER (quote_symbol = 'USDT') AS rate
    FROM {{priced_ticks}}
    GROUP BY ALL
)
WHERE rate IS NOT NULL
GROUP BY ALL
