SELECT exchange, event_ts, last_price, quote_symbol
FROM price_ticks
WHERE event_ts >= (SELECT max(event_ts) - INTERVAL 2 HOUR FROM price_ticks)
QUALIFY row_number() OVER (
    PARTITION BY exchange
    ORDER BY event_ts DESC, arrived_at DESC, last_price DESC, quote_symbol DESC NULLS LAST
) = 1
