SELECT user_id, coalesce(winner.country_code, user_registry.country_code) AS country_code,
    updated_at, update_id AS last_update_id
FROM user_registry
FULL JOIN (
    SELECT * FROM {{valid_updates}}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) = 1
) AS winner USING (user_id)
