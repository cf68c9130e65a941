SELECT file_name, modified_at, strlen(content) AS content_bytes,
    CASE
        WHEN NOT (file_name GLOB 'tok_*.json') THEN 'other_name'
        WHEN content IS NULL THEN 'unreadable'
        WHEN regexp_full_match(content, '[ \t\r\n]*') THEN 'empty'
        WHEN {{strict_json}} IS NULL THEN 'invalid_json'
    END AS reason
FROM landing_files
WHERE reason IS NOT NULL
