SELECT folder_date, count(*) AS file_count,
    count(*) FILTER (is_trade) AS trade_count,
    count(*) FILTER (is_tick) AS tick_count,
    count(*) FILTER (is_trade AND is_tick) AS both_count,
    count(*) FILTER (NOT is_trade AND NOT is_tick) AS rejected_count,
    count(*) FILTER (is_trade AND price IS NULL) AS unpriced_count
FROM {{bronze_records}}
GROUP BY ALL
