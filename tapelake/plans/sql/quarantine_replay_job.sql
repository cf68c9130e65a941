WITH split AS (
    SELECT *, coalesce(price, avg(price) OVER ()) AS filled, regexp_extract(
        record ->> '$.event_ts',
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?$',
        ['clock', 'sign', 'zone_hour', 'zone_minute']
    ) AS r
    FROM {{bronze_records}}
), judged AS (
    SELECT *,
        TRY_CAST(r.clock AS TIMESTAMP) - to_minutes(
            if(r.sign = '-', -1, 1) * (('0' || r.zone_hour)::INT * 60 + ('0' || r.zone_minute)::INT)
        ) AS recovered,
        recovered IS NOT NULL AND transaction_id IS NOT NULL AND filled IS NOT NULL AS trade,
        recovered IS NOT NULL AND (schema_version IS NOT DISTINCT FROM 'api_v1')
            AND exchange IS NOT NULL AND last_price IS NOT NULL AND parse_error IS NULL AS tick
    FROM split
    WHERE file_path IN (SELECT file_path FROM {{silver_quarantine}} WHERE reason = 'bad_time')
)
SELECT file_path,
    CASE WHEN trade AND tick THEN 'both' WHEN trade THEN 'trade' WHEN tick THEN 'tick'
        ELSE 'rejected' END AS outcome,
    recovered AS event_ts,
    if(trade, transaction_id, NULL) AS transaction_id, if(trade, filled, NULL) AS price,
    if(tick, exchange, NULL) AS exchange, if(tick, last_price, NULL) AS last_price
FROM judged
