SELECT event_ts::DATE::TIMESTAMP AS day_ts,
    count(*) FILTER (in_time) AS first_tx_count, count(*) AS final_tx_count,
    avg(price) FILTER (in_time) AS first_avg_price, avg(price) AS final_avg_price,
    sum(notional) FILTER (in_time) AS first_notional, sum(notional) AS final_notional,
    max(arrived_at) AS settled_at
FROM (SELECT *, arrived_at < event_ts::DATE + INTERVAL 25 HOUR AS in_time FROM trades)
GROUP BY ALL
HAVING NOT bool_and(in_time)
