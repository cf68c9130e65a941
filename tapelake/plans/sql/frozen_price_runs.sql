WITH instants AS (
    SELECT exchange, event_ts, max(last_price) AS price
    FROM price_ticks
    WHERE isfinite(last_price)
    GROUP BY ALL
), marked AS (
    SELECT *,
        price = lag(price) OVER feed AND event_ts <= lag(event_ts) OVER feed + INTERVAL 5 MINUTE
            AS continues
    FROM instants
    WINDOW feed AS (PARTITION BY exchange ORDER BY event_ts)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY exchange ORDER BY event_ts) AS run
    FROM marked
)
SELECT exchange, min(event_ts) AS run_start, max(event_ts) AS run_end, max(price) AS last_price,
    count(*) AS instant_count
FROM numbered
GROUP BY exchange, run
HAVING instant_count >= 5 AND run_end >= run_start + INTERVAL 5 MINUTE
