SELECT exchange, date_trunc('minute', event_ts) AS minute_ts,
    list_sort(list(last_price))[(count(*) + 1) // 2] AS price
FROM {{priced_ticks}}
GROUP BY ALL
