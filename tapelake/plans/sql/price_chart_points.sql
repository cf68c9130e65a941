SELECT *
FROM (
    SELECT DISTINCT exchange, quote_symbol, event_ts, last_price
    FROM price_ticks
    WHERE isfinite(last_price)
)
WINDOW slice AS (PARTITION BY exchange, quote_symbol, date_trunc('hour', event_ts))
QUALIFY 1 IN (
    row_number() OVER (slice ORDER BY event_ts, last_price),
    row_number() OVER (slice ORDER BY event_ts DESC, last_price DESC),
    row_number() OVER (slice ORDER BY last_price, event_ts),
    row_number() OVER (slice ORDER BY last_price DESC, event_ts)
)
