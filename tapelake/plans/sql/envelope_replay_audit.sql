WITH answers AS (
    SELECT file_path, exchange, json_extract(record, '$.response') AS answer,
        last_price AS stored_price, quote_symbol AS stored_quote, parse_error AS stored_error
    FROM {{bronze_records}}
    WHERE schema_version = 'api_v1' AND exchange IS NOT NULL
)
SELECT file_path, exchange, stored_price, stored_quote, stored_error,
    last_price AS replayed_price, quote_symbol AS replayed_quote, parse_error AS replayed_error
FROM {{answer_readings}}
WHERE (stored_price, stored_quote, stored_error)
    IS DISTINCT FROM (last_price, quote_symbol, parse_error)
