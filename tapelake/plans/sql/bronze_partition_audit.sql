WITH files AS (SELECT * FROM bronze_files)
SELECT file_path, folder_date, file_date AS expected_date, date_source
FROM {{dated_files}}
WHERE file_date <> folder_date
