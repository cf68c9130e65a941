WITH RECURSIVE kept(pass, day_ts, price) AS (
    SELECT 0, event_ts::DATE::TIMESTAMP, price FROM trades WHERE isfinite(price)
    UNION ALL
    SELECT pass + 1, day_ts, price
    FROM kept
    WHERE pass < 10
    QUALIFY abs(price - avg(price) OVER (PARTITION BY day_ts))
        <= 3 * stddev_pop(price) OVER (PARTITION BY day_ts) + 1e-9
), passes AS (
    SELECT day_ts, pass, count(*) AS size, avg(price) AS mean FROM kept GROUP BY ALL
)
SELECT day_ts, max(size) AS tx_count, arg_min(mean, pass) AS avg_price, min(size) AS kept_count,
    arg_max(mean, pass) AS robust_price, (count(DISTINCT size) - 1)::INT AS rounds
FROM passes
GROUP BY ALL
