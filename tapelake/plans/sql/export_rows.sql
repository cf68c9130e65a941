SELECT *, split_part(file_path, '/', 1) AS folder,
    ends_with(file_path, '.parquet') AND NOT regexp_matches(file_path, '(^|/)_') AS is_data,
    starts_with(folder, 'price_ticks__') AS is_run
FROM tick_exports
