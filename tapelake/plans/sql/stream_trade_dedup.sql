SELECT DISTINCT transaction_id, user_id, price, volume, notional, event_ts FROM trades
