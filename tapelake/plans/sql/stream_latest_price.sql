SELECT exchange, quote_symbol, event_ts, last_price, count(*) OVER series AS tick_count,
    event_ts < max(event_ts) OVER () - INTERVAL 2 HOUR AS is_stale
FROM price_ticks
WINDOW series AS (PARTITION BY exchange, quote_symbol)
QUALIFY row_number() OVER (series ORDER BY event_ts DESC, arrived_at DESC, last_price DESC) = 1
