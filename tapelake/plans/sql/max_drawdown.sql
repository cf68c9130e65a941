WITH periods AS (
    SELECT exchange, quote_symbol, time_bucket(INTERVAL 5 MINUTE, event_ts) AS period_ts,
        list_sort(list(last_price))[(count(*) + 1) // 2] AS price
    FROM {{priced_ticks}}
    GROUP BY ALL
    HAVING count(*) >= 3
), peaks AS (
    SELECT *, max(price) OVER (PARTITION BY exchange, quote_symbol ORDER BY period_ts) AS peak_price
    FROM periods
)
SELECT exchange, quote_symbol, period_ts::DATE::TIMESTAMP AS day_ts,
    min(period_ts) OVER (PARTITION BY exchange, quote_symbol, peak_price) AS peak_ts, peak_price,
    period_ts AS trough_ts, price AS trough_price, price / peak_price AS trough_ratio
FROM peaks
QUALIFY row_number() OVER (
    PARTITION BY exchange, quote_symbol, day_ts ORDER BY trough_ratio, period_ts
) = 1
