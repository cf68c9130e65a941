-- The rows of files(content) with the typed fields of trades and of ticks.
WITH parsed AS (
    SELECT *, {{strict_json}} AS record FROM files
), split AS (
    SELECT *, regexp_extract(
        json_extract_string(record, '$.event_ts'),
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,3})'
            || '(?:Z|([+-])(\d\d)([0-5]\d)?)$',
        ['clock', 'sign', 'zone_hour', 'zone_minute']
    ) AS t
    FROM parsed
), typed AS (
    SELECT *,
        json_type(record) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
        json_extract_string(record, '$.transaction_id') AS transaction_id,
        CASE WHEN json_type(record, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(record, '$.user_id') AS BIGINT) END AS user_id,
        json_extract_string(record, '$.asset_symbol') AS asset_symbol,
        CASE WHEN json_type(record, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract_string(record, '$.price')::DOUBLE END AS price,
        CASE WHEN json_type(record, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract_string(record, '$.volume')::DOUBLE END AS volume,
        CASE WHEN json_type(record, '$.notional') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN json_extract_string(record, '$.notional')::DOUBLE END AS notional,
        TRY_CAST(t.clock AS TIMESTAMP) - to_minutes(
            if(t.sign = '-', -1, 1) * (('0' || t.zone_hour)::INT * 60 + ('0' || t.zone_minute)::INT)
        ) AS event_ts,
        json_extract_string(record, '$.schema_version') AS schema_version,
        json_extract_string(record, '$.exchange') AS exchange,
        json_extract_string(record, '$.url') AS url,
        TRY_CAST(json_extract_string(record, '$.parsed.last_price') AS DOUBLE) AS last_price,
        json_extract_string(record, '$.parsed.quote_symbol') AS quote_symbol,
        json_extract_string(record, '$.parsed.parse_error') AS parse_error
    FROM split
)
SELECT *,
    transaction_id IS NOT NULL AND event_ts IS NOT NULL AS is_trade,
    (schema_version IS NOT DISTINCT FROM 'api_v1') AND event_ts IS NOT NULL
        AND exchange IS NOT NULL AND last_price IS NOT NULL AND parse_error IS NULL AS is_tick
FROM typed
