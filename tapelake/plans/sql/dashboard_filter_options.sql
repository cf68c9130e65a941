SELECT min(event_ts)::DATE AS first_day, max(event_ts)::DATE AS last_day,
    (SELECT coalesce(list_sort(list(DISTINCT exchange)), []) FROM price_ticks) AS exchanges
FROM trades
