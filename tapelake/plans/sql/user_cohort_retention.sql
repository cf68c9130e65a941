WITH cohorts AS (
    SELECT user_id, cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (
        SELECT user_id, date_trunc('week', min(event_ts))::DATE AS cohort_week
        FROM trades
        WHERE user_id IS NOT NULL
        GROUP BY ALL
    )
)
SELECT cohort_week, ((event_ts::DATE - cohort_week) // 7)::INT AS week_offset,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM trades JOIN cohorts USING (user_id)
GROUP BY cohort_week, week_offset, cohort_users
