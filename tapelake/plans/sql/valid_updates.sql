SELECT * FROM user_updates WHERE user_id IS NOT NULL AND country_code IS NOT NULL
