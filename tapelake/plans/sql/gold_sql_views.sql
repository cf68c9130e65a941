SELECT view_name, coalesce(hour_ts, day_ts) AS period_ts, country_code, avg_price, total_volume,
    total_notional, tx_count
FROM (
    SELECT 'gold_hourly' AS view_name, * FROM {{trades_hourly}}
    UNION ALL BY NAME SELECT 'gold_daily' AS view_name, * FROM {{trades_daily}}
    UNION ALL BY NAME SELECT 'gold_country_daily' AS view_name, * FROM {{trades_country_daily}}
)
