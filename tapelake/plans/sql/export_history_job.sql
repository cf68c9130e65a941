WITH counts AS (
    SELECT exchange, quote_symbol, event_ts, last_price, folder, count(*) AS row_count
    FROM {{export_rows}} WHERE is_data AND is_run GROUP BY ALL
), runs AS (
    SELECT folder, row_number() OVER by_name AS number, lead(folder) OVER by_name AS next_run
    FROM (SELECT DISTINCT folder FROM counts) WINDOW by_name AS (ORDER BY folder)
)
SELECT exchange, quote_symbol, event_ts, last_price, min(folder) AS first_run,
    last(next_run ORDER BY number) AS end_run, row_count
FROM (
    SELECT *, number - row_number() OVER (
        PARTITION BY exchange, quote_symbol, event_ts, last_price, row_count ORDER BY number
    ) AS stretch
    FROM counts JOIN runs USING (folder)
)
GROUP BY exchange, quote_symbol, event_ts, last_price, row_count, stretch
