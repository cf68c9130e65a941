WITH states AS (
    SELECT user_id, country_code, NULL::TIMESTAMP AS valid_from FROM user_registry
    UNION ALL
    SELECT user_id, arg_max(country_code, update_id), updated_at FROM {{valid_updates}} GROUP BY ALL
), changes AS (
    SELECT * FROM states
    QUALIFY country_code IS DISTINCT FROM
        lag(country_code) OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
)
SELECT user_id, (row_number() OVER history)::INT AS version, country_code, valid_from,
    lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
