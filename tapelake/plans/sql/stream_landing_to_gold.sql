WITH files AS (
    SELECT content FROM landing_files WHERE file_name GLOB 'tok_*.json'
), trades AS (
    SELECT *
    FROM (SELECT * REPLACE (coalesce(price, avg(price) OVER ()) AS price) FROM {{typed_records}})
    WHERE is_trade AND price IS NOT NULL
)
SELECT * FROM {{trades_hourly}}
