WITH written AS (
    SELECT 'stored_account' AS table_name, process__id FROM stored_account
    UNION ALL SELECT 'stored_contact', process__id FROM stored_contact
    UNION ALL SELECT 'stored_workorder', process__id FROM stored_workorder
    UNION ALL SELECT 'bad_records', process__id FROM bad_records
    UNION ALL SELECT 'duplicate_records', process__id FROM duplicate_records
), judged AS (
    SELECT *, process__id IN (SELECT process__id FROM load_audit) AS is_audited FROM written
), listed AS (
    SELECT unnest(['stored_account', 'stored_contact', 'stored_workorder', 'bad_records',
        'duplicate_records']) AS table_name
)
SELECT table_name,
    count(process__id) AS rows_before,
    count(*) FILTER (NOT is_audited) AS rows_removed,
    count(*) FILTER (is_audited) AS rows_after,
    list_sort(coalesce(list(DISTINCT process__id) FILTER (NOT is_audited), [])) AS runs_removed
FROM listed LEFT JOIN judged USING (table_name)
GROUP BY table_name
