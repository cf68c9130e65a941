SELECT event_ts::DATE::TIMESTAMP AS day_ts, avg(price) AS avg_price,
    sum(volume) AS total_volume, sum(notional) AS total_notional, count(*) AS tx_count
FROM trades
GROUP BY ALL
