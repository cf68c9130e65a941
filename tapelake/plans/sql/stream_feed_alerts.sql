SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, collector_id, exchange,
    min(polled_at) AS started_at, list_sort(list(polled_at))[3] AS alerted_at,
    count(*) FILTER (NOT fetch_ok) AS failed_polls, max(polled_at) FILTER (fetch_ok) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (fetch_ok) OVER (
        PARTITION BY collector_id, exchange ORDER BY polled_at DESC, poll_id DESC
    ) AS successes_left
    FROM exchange_polls
)
GROUP BY collector_id, exchange, successes_left
HAVING failed_polls >= 3
