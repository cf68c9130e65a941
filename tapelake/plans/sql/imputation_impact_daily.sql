SELECT event_ts::DATE::TIMESTAMP AS day_ts, count(*) AS tx_count,
    count(*) - count(price) AS filled_count, any_value(fill) AS fill_price,
    avg(price) AS avg_observed, avg(coalesce(price, fill)) AS avg_filled
FROM (SELECT *, avg(price) OVER () AS fill FROM {{bronze_records}})
WHERE is_trade
GROUP BY ALL
