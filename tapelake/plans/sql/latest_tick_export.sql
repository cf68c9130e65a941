WITH data_rows AS (SELECT * FROM {{export_rows}} WHERE is_data)
SELECT folder, exchange, quote_symbol, event_ts, last_price
FROM data_rows
WHERE event_ts IS NOT NULL AND folder = (
    SELECT coalesce(max(folder) FILTER (folder = 'price_ticks'), max(folder) FILTER (is_run))
    FROM data_rows
)
