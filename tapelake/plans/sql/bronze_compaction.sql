SELECT file_path, folder_date, strlen(content) AS content_bytes, sha256(content) AS content_sha256
FROM bronze_files
