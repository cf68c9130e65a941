SELECT exchange, quote_symbol, time_bucket(INTERVAL 5 MINUTE, event_ts) AS period_ts,
    first(last_price ORDER BY event_ts, last_price) AS open_price,
    max(last_price) AS high_price, min(last_price) AS low_price,
    last(last_price ORDER BY event_ts, last_price) AS close_price,
    count(*) AS tick_count
FROM {{priced_ticks}}
GROUP BY ALL
