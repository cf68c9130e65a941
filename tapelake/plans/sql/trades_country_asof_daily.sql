SELECT event_ts::DATE::TIMESTAMP AS day_ts, country_code, avg(price) AS avg_price,
    sum(volume) AS total_volume, sum(notional) AS total_notional, count(*) AS tx_count
FROM trades JOIN {{user_country_history}} USING (user_id)
WHERE (valid_from IS NULL OR valid_from <= event_ts) AND (valid_to IS NULL OR event_ts < valid_to)
GROUP BY ALL
