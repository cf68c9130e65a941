SELECT exchange, quote_symbol, minute_ts, max(event_ts) AS tick_ts,
    last(last_price ORDER BY event_ts, last_price) AS last_price
FROM (
    SELECT *, unnest(generate_series(
        date_trunc('minute', event_ts), event_ts + INTERVAL 15 MINUTE, INTERVAL 1 MINUTE
    )) AS minute_ts
    FROM {{priced_ticks}}
)
WHERE minute_ts >= event_ts
GROUP BY ALL
