WITH written AS (
    SELECT 'audit' AS kind, process__id, load_date, id FROM load_audit
    UNION ALL SELECT 'loaded', process__id, load_date, NULL FROM stored_account
    UNION ALL SELECT 'loaded', process__id, load_date, NULL FROM stored_contact
    UNION ALL SELECT 'loaded', process__id, load_date, NULL FROM stored_workorder
    UNION ALL SELECT 'bad', process__id, load_date, NULL FROM bad_records
    UNION ALL SELECT 'duplicate', process__id, load_date, NULL FROM duplicate_records
)
SELECT process__id,
    min(load_date) AS load_date,
    count(DISTINCT id) AS batches,
    batches > 0 AS audited,
    count(*) FILTER (kind = 'loaded') AS loaded,
    count(*) FILTER (kind = 'bad') AS bad,
    count(*) FILTER (kind = 'duplicate') AS duplicates,
    (bad + duplicates) / nullif(loaded + bad + duplicates, 0) AS reject_share
FROM written
GROUP BY process__id
