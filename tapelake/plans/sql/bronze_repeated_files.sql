SELECT sha256(content) AS content_sha256, count(*) AS file_count,
    first(file_path ORDER BY modified_at, file_path) AS first_path,
    min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM bronze_files
GROUP BY content
HAVING file_count > 1
