WITH marked AS (
    SELECT *, NOT coalesce((record ->> '$.user_id') IN (
        SELECT user_id::VARCHAR FROM user_registry WHERE country_code = 'XQ'
    ), false) AS stays
    FROM {{bronze_records}}
), priced AS (
    SELECT *, coalesce(price, avg(price) OVER ()) AS price_before,
        if(stays, coalesce(price, avg(price) FILTER (stays) OVER ()), NULL) AS price_after
    FROM marked
)
SELECT store_name, event_ts::DATE AS day, count(*) AS before_count,
    count(price_after) AS after_count, avg(price_after) AS after_avg_price
FROM (SELECT *, unnest(['silver', 'gold']) AS store_name FROM priced)
WHERE is_trade AND price_before IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'bronze', folder_date, count(*), count(*) FILTER (stays), NULL FROM marked GROUP BY 2
UNION ALL
SELECT 'users', NULL, count(*), count(*) FILTER (country_code <> 'XQ'), NULL FROM user_registry
HAVING count(*) > 0
