SELECT *,
    CASE WHEN iteration = max(iteration) OVER (PARTITION BY collector_id)
        THEN if(validate_failed > 0, 2, 0) END AS exit_code
FROM (
    SELECT collector_id, iteration, count(*) AS scanned,
        count(*) FILTER (fetch_ok) AS succeeded,
        count(*) FILTER (NOT fetch_ok) AS failed,
        count(*) FILTER (NOT fetch_ok OR last_price IS NULL) AS validate_failed
    FROM {{poll_readings}}
    GROUP BY ALL
)
