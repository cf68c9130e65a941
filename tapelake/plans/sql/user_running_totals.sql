SELECT transaction_id, user_id, event_ts, count(*) OVER past AS running_count,
    sum(if(isfinite(volume), volume, 0)) OVER past AS running_volume,
    sum(if(isfinite(notional), notional, 0)) OVER past AS running_notional,
    count(*) OVER last_day AS count_24h,
    sum(if(isfinite(notional), notional, 0)) OVER last_day AS notional_24h
FROM trades
WHERE user_id IS NOT NULL
WINDOW past AS (PARTITION BY user_id ORDER BY event_ts),
    last_day AS (PARTITION BY user_id ORDER BY epoch_us(event_ts) RANGE 86399999999 PRECEDING)
