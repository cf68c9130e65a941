SELECT exchange, quote_symbol, event_ts, last_price
FROM price_ticks
WHERE event_ts >= (SELECT max(event_ts) - INTERVAL 2 HOUR FROM price_ticks)
    AND exchange IN ('kraken', 'okx', 'bybit')
