SELECT transaction_id, user_id, asset_symbol, filled AS price, volume, notional, event_ts,
    schema_version
FROM (SELECT *, coalesce(price, avg(price) OVER ()) AS filled FROM {{bronze_records}})
WHERE is_trade AND filled IS NOT NULL
