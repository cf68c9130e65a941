SELECT file_path,
    CASE WHEN NOT is_object THEN 'other' WHEN schema_version = 'api_v1' THEN 'tick' ELSE 'trade' END
        AS record_kind,
    CASE
        WHEN record_kind = 'other' THEN 'not_object'
        WHEN record_kind = 'trade' THEN if(transaction_id IS NULL, 'no_id', 'bad_time')
        WHEN event_ts IS NULL THEN 'bad_time'
        WHEN exchange IS NULL THEN 'no_exchange'
        WHEN parse_error IS NOT NULL THEN 'parse_error'
        ELSE 'no_price'
    END AS reason
FROM {{bronze_records}}
WHERE NOT is_trade AND NOT is_tick
