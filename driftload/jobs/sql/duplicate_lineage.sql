WITH stored AS (
    SELECT 'account' AS entity, sha_key, load_date, process__id, message__id FROM stored_account
    UNION ALL SELECT 'contact', sha_key, load_date, process__id, message__id FROM stored_contact
    UNION ALL SELECT 'workorder', sha_key, load_date, process__id, message__id FROM stored_workorder
), originals AS (
    SELECT DISTINCT ON (entity, sha_key) * FROM stored
    ORDER BY load_date, process__id, message__id NULLS LAST
), duplicates AS (
    SELECT lower(entitylogicalname) AS entity, * FROM duplicate_records
)
SELECT entity, sha_key,
    count(*) AS copies,
    count(DISTINCT d.process__id) AS runs,
    o.process__id IS NOT NULL AS has_original,
    o.process__id AS original_run,
    o.message__id AS original_message,
    count(*) FILTER (d.message__id = o.message__id) AS same_id_copies
FROM duplicates d LEFT JOIN originals o USING (entity, sha_key)
GROUP BY ALL
