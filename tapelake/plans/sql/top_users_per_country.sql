SELECT country_code,
    row_number() OVER (
        PARTITION BY country_code ORDER BY round(total_notional, 2) DESC, user_id
    )::INT AS position,
    user_id, total_notional, tx_count,
    total_notional / sum(total_notional) OVER (PARTITION BY country_code) AS country_share
FROM (
    SELECT country_code, user_id, sum(notional) AS total_notional, count(*) AS tx_count
    FROM trades JOIN user_registry USING (user_id)
    WHERE isfinite(notional) AND notional > 0
    GROUP BY ALL
)
QUALIFY position <= 5
