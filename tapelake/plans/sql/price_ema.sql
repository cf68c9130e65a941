-- Closes more than 1500 steps back weigh less than 1e-50, so the fold can start there.
SELECT exchange, quote_symbol, minute_ts, close_price,
    list_reduce(closes, lambda average, price: 2 / 13 * price + 11 / 13 * average) AS ema_12,
    list_reduce(closes, lambda average, price: 2 / 27 * price + 25 / 27 * average) AS ema_26
FROM (
    SELECT *, list(close_price) OVER (
        PARTITION BY exchange, quote_symbol ORDER BY minute_ts ROWS 1500 PRECEDING
    ) AS closes
    FROM {{minute_closes}}
)
