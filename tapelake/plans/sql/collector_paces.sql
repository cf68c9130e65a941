WITH iterations AS (
    SELECT collector_id, iteration, min(polled_at) AS first_poll, max(polled_at) AS last_poll,
        count(*) AS polls, count(*) FILTER (NOT fetch_ok) AS failures
    FROM exchange_polls
    GROUP BY ALL
), steps AS (
    SELECT *, iteration - lag(iteration) OVER run AS step,
        (epoch_us(first_poll) - epoch_us(lag(first_poll) OVER run)) / 1e6 AS seconds
    FROM iterations
    WINDOW run AS (PARTITION BY collector_id ORDER BY iteration)
)
SELECT collector_id, min(first_poll) AS started_at, max(last_poll) AS ended_at,
    count(*) AS iteration_count, coalesce(sum(step - 1), 0)::BIGINT AS missed_iterations,
    sum(polls)::BIGINT AS poll_count, sum(failures)::BIGINT AS failed_count,
    sum(seconds) / sum(step) AS interval_seconds,
    max(epoch_us(last_poll) - epoch_us(first_poll)) / 1e6 AS slowest_seconds
FROM steps
GROUP BY ALL
