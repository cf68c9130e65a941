WITH regular AS (
    SELECT DISTINCT country_code AS suggested_code
    FROM user_registry
    WHERE regexp_full_match(country_code, '[A-Z]{2}')
)
SELECT country_code, count(DISTINCT user_id) AS user_count, count(transaction_id) AS tx_count,
    coalesce(sum(notional), 0) AS total_notional, suggested_code
FROM user_registry
LEFT JOIN trades USING (user_id)
LEFT JOIN regular ON suggested_code = upper(trim(country_code, ' '))
WHERE NOT regexp_full_match(country_code, '[A-Z]{2}')
GROUP BY ALL
