WITH prices AS {{minute_prices}}, changes AS (
    SELECT now.exchange, now.minute_ts, ln(now.price / previous.price) AS change
    FROM prices AS now
    JOIN prices AS previous
        ON previous.exchange = now.exchange
        AND previous.minute_ts + INTERVAL 1 MINUTE = now.minute_ts
    WHERE abs(change) <= 0.02
)
SELECT one.exchange AS leader, other.exchange AS follower,
    date_diff('minute', one.minute_ts, other.minute_ts)::INT AS lag_minutes, count(*) AS pair_count,
    CASE WHEN count(*) >= 3 AND count(DISTINCT one.change) > 1 AND count(DISTINCT other.change) > 1
        THEN corr(one.change, other.change) END AS correlation
FROM changes AS one
JOIN changes AS other
    ON other.minute_ts BETWEEN one.minute_ts AND one.minute_ts + INTERVAL 5 MINUTE
GROUP BY ALL
HAVING leader <> follower
