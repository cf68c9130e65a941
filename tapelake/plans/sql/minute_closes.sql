SELECT exchange, quote_symbol, date_trunc('minute', event_ts) AS minute_ts,
    last(last_price ORDER BY event_ts, last_price) AS close_price
FROM {{priced_ticks}}
GROUP BY ALL
