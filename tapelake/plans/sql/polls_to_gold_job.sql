WITH price_ticks AS {{stream_silver_ticks}}
SELECT * FROM {{price_hourly}}
