SELECT exchange, quote_symbol, event_ts, avg(last_price) OVER band AS avg_price,
    min(last_price) OVER band AS min_price, max(last_price) OVER band AS max_price,
    count(*) OVER band AS tick_count
FROM {{priced_ticks}}
WINDOW band AS (
    PARTITION BY exchange, quote_symbol ORDER BY event_ts
    RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND CURRENT ROW
)
QUALIFY row_number() OVER (PARTITION BY exchange, quote_symbol, event_ts) = 1
