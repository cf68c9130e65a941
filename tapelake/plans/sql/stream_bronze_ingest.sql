SELECT file_name, folder, content FROM {{matching_landing_files}} WHERE is_json
