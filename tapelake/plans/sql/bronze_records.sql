WITH files AS (SELECT * FROM bronze_files)
SELECT * FROM {{typed_records}}
