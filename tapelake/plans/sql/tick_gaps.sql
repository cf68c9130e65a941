SELECT exchange, event_ts AS gap_start,
    coalesce(next_ts, newest) AS gap_end,
    (epoch_us(gap_end) - epoch_us(event_ts)) / 1e6 AS gap_seconds,
    next_ts IS NULL AS is_open
FROM (
    SELECT *, lead(event_ts) OVER (PARTITION BY exchange ORDER BY event_ts) AS next_ts,
        max(event_ts) OVER () AS newest
    FROM (SELECT DISTINCT exchange, event_ts FROM price_ticks)
)
WHERE gap_seconds > 300
