WITH RECURSIVE objects AS (
    SELECT file_path, folder_date, record,
        CASE WHEN json_type(record, '$.schema_version') = 'VARCHAR'
            THEN schema_version END AS version
    FROM {{bronze_records}}
    WHERE is_object
), nodes(file_path, field_path, node) AS (
    SELECT file_path, NULL::VARCHAR, record FROM objects
    UNION ALL
    SELECT file_path,
        if(kind = 'ARRAY', field_path || '[]', coalesce(field_path || '.', '') || name),
        coalesce(child, 'null'::JSON)
    FROM (
        SELECT file_path, field_path, json_type(node) AS kind, unnest(json_keys(node)) AS name,
            unnest(if(json_type(node) = 'ARRAY', node -> '$[*]', node -> '$.*')) AS child
        FROM nodes
    )
)
SELECT version AS schema_version, field_path,
    CASE
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(node))
    END AS json_type,
    count(DISTINCT file_path) AS file_count,
    min(folder_date) AS first_date, max(folder_date) AS last_date
FROM nodes JOIN objects USING (file_path)
WHERE field_path IS NOT NULL
GROUP BY ALL
