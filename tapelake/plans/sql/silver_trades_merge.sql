SELECT transaction_id, user_id, price, volume, notional, event_ts, arrived_at
FROM trades
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY arrived_at DESC, event_ts DESC, price DESC, volume DESC NULLS LAST,
        notional DESC NULLS LAST, user_id DESC NULLS LAST
) = 1
