SELECT file_name, if(is_json, 'moved', 'skipped') AS status,
    CASE WHEN is_json THEN date_source END AS date_source,
    CASE WHEN is_json THEN folder END AS folder,
    CASE WHEN is_json THEN held END AS name_clash,
    CASE WHEN is_json THEN if(
        held, file_name[:-6] || '_' || md5(file_name || modified_at) || '.json', file_name
    ) END AS stored_name
FROM (
    SELECT *, folder || '/' || file_name IN (SELECT file_path FROM bronze_files) AS held
    FROM {{matching_landing_files}}
)
