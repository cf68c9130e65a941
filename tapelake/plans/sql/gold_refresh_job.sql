SELECT table_name, coalesce(hour_ts, day_ts) AS period_ts, country_code, exchange, quote_symbol,
    avg_price, min_price, max_price, total_volume, total_notional,
    coalesce(tx_count, tick_count) AS row_count
FROM (
    SELECT 'hourly' AS table_name, * FROM {{trades_hourly}}
    UNION ALL BY NAME SELECT 'daily' AS table_name, * FROM {{trades_daily}}
    UNION ALL BY NAME SELECT 'country_daily' AS table_name, * FROM {{trades_country_daily}}
    UNION ALL BY NAME SELECT 'price_hourly' AS table_name, * FROM {{price_hourly}}
    UNION ALL BY NAME SELECT 'price_daily' AS table_name, * FROM {{price_daily}}
)
