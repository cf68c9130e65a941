SELECT exchange, quote_symbol, event_ts, last_price,
    count(*) FILTER (age = 2) AS old_count, count(*) FILTER (age = 1) AS new_count,
    if(new_count > old_count, 'added', 'removed') AS change
FROM (
    SELECT *, dense_rank() OVER (ORDER BY folder DESC) AS age
    FROM {{export_rows}}
    WHERE is_data AND is_run
)
GROUP BY exchange, quote_symbol, event_ts, last_price
HAVING old_count <> new_count
