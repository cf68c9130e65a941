SELECT file_name, row_number() OVER (ORDER BY file_name)::INT AS position,
    if(is_json, 'move', 'skip') AS action, CASE WHEN is_json THEN folder END AS folder
FROM {{matching_landing_files}}
QUALIFY position <= 200
