SELECT coalesce(sum(tx_count), 0)::BIGINT AS tx_count,
    coalesce(sum(total_volume), 0) AS total_volume,
    coalesce(sum(total_notional), 0) AS total_notional,
    count(*) AS day_count, avg(avg_price) AS mean_of_daily_avg
FROM {{trades_daily}}
WHERE day_ts::DATE BETWEEN '2025-12-22' AND '2026-01-11'
