SELECT transaction_id, count(*) AS delivery_count,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
    concat_ws(',',
        CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
        CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END,
        CASE WHEN count(DISTINCT [volume]) > 1 THEN 'volume' END,
        CASE WHEN count(DISTINCT [notional]) > 1 THEN 'notional' END,
        CASE WHEN count(DISTINCT [event_ts]) > 1 THEN 'event_ts' END
    ) AS changed_fields
FROM trades
GROUP BY transaction_id
HAVING changed_fields <> ''
