SELECT poll_id, exchange, last_price, quote_symbol, parse_error FROM {{poll_readings}}
