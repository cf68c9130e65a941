WITH files AS (SELECT * FROM landing_files WHERE file_name GLOB 'tok_*.json')
SELECT * FROM {{dated_files}}
