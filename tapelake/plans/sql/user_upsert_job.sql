SELECT user_id, latest.country_code,
    CASE
        WHEN user_registry.country_code IS NULL THEN 'inserted'
        WHEN user_registry.country_code = latest.country_code THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM {{stream_user_upsert}} AS latest LEFT JOIN user_registry USING (user_id)
