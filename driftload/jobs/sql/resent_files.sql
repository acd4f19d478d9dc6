SELECT file_id, batch_path, strlen(content) AS bytes,
    first_value(file_id) OVER copies AS first_file_id,
    first_value(batch_path) OVER copies AS first_batch_path
FROM landing_files
WHERE content != ''
WINDOW copies AS (PARTITION BY content ORDER BY file_id)
QUALIFY file_id != first_file_id
