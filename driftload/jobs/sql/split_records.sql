WITH files AS (
    SELECT file_id, batch_path, list_filter(
        regexp_split_to_array(
            replace(content, '{"entitydata":', chr(10) || '{"entitydata":'), '[\r\n]'),
        lambda piece: regexp_matches(piece, '[^ \t]')) AS records
    FROM landing_files
)
SELECT file_id, generate_subscripts(records, 1)::INT AS record_no, batch_path,
    unnest(records) AS record_text
FROM files
