WITH stored AS (
    SELECT 'stored_account' AS table_name, sha_key, load_date, process__id FROM stored_account
    UNION ALL SELECT 'stored_contact', sha_key, load_date, process__id FROM stored_contact
    UNION ALL SELECT 'stored_workorder', sha_key, load_date, process__id FROM stored_workorder
)
SELECT *, count(*) OVER copies - 1 AS rows_dropped
FROM stored
WINDOW copies AS (PARTITION BY table_name, sha_key)
QUALIFY row_number() OVER (copies ORDER BY load_date, process__id) = 1
