WITH files AS (
    SELECT content FROM bronze_files
    UNION ALL
    SELECT content FROM {{matching_landing_files}} WHERE is_json
), records AS (
    SELECT * REPLACE (coalesce(price, avg(price) OVER ()) AS price) FROM {{typed_records}}
), trades AS (
    SELECT * FROM records WHERE is_trade AND price IS NOT NULL
), price_ticks AS (
    SELECT * FROM records WHERE is_tick
)
SELECT * FROM {{gold_refresh_job}}
