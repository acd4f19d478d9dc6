SELECT batch_path,
    string_split(batch_path, '/')[-1] AS batch_name,
    strftime(b.modified_at, '%Y-%m-%d') AS date_,
    count(file_id) AS files,
    count(*) FILTER (content = '') AS empty_files,
    coalesce(sum(strlen(content)), 0)::BIGINT AS total_bytes,
    max(f.modified_at) AS newest_file_at
FROM landing_batches b LEFT JOIN landing_files f USING (batch_path)
GROUP BY ALL
