WITH held AS (
    SELECT file_path, content AS held_content,
        unnest([name, regexp_replace(name, '_[0-9a-f]{32}\.json$', '.json')]) AS file_name
    FROM (SELECT *, split_part(file_path, '/', -1) AS name FROM bronze_files)
)
SELECT file_name,
    CASE WHEN bool_or(content = held_content) THEN 'archive'
        WHEN count(file_path) > 0 THEN 'keep_changed' ELSE 'keep_new' END AS action,
    min(file_path) FILTER (content = held_content) AS bronze_path
FROM landing_files LEFT JOIN held USING (file_name)
GROUP BY file_name
