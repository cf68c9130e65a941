WITH held AS (
    SELECT exchange, quote_symbol, event_ts, max(last_price) AS price,
        least(
            lead(event_ts) OVER (PARTITION BY exchange, quote_symbol ORDER BY event_ts),
            event_ts + INTERVAL 5 MINUTE
        ) AS end_ts
    FROM {{priced_ticks}}
    GROUP BY exchange, quote_symbol, event_ts
), pieces AS (
    SELECT *,
        epoch_us(least(end_ts, hour_ts + INTERVAL 1 HOUR)) - epoch_us(greatest(event_ts, hour_ts))
            AS micros
    FROM (
        SELECT *, unnest(range(date_trunc('hour', event_ts), end_ts, INTERVAL 1 HOUR)) AS hour_ts
        FROM held
    )
)
SELECT exchange, quote_symbol, hour_ts, sum(micros) / 1e6 AS covered_seconds,
    sum(price * micros) / sum(micros) AS twap
FROM pieces
GROUP BY ALL
