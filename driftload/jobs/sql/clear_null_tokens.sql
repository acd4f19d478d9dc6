WITH stored AS (
    SELECT 'stored_account' AS table_name, *
    FROM (SELECT process__id AS run, load_date AS loaded, * FROM stored_account)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run, loaded))))
    UNION ALL
    SELECT 'stored_contact' AS table_name, *
    FROM (SELECT process__id AS run, load_date AS loaded, * FROM stored_contact)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run, loaded))))
    UNION ALL
    SELECT 'stored_workorder' AS table_name, *
    FROM (SELECT process__id AS run, load_date AS loaded, * FROM stored_workorder)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run, loaded))))
), cells AS (
    SELECT * FROM stored
    WHERE column_name NOT IN ('entitylogicalname', 'eventtype', 'message__id', 'operationcreatedon',
        'primaryentityid', 'process__id', 'load_date', 'sha_key', 'sha_key2')
)
SELECT table_name, column_name,
    count(*) FILTER (value = 'None') AS replaced,
    count(*) FILTER (value IN ('', 'None')) AS empty_after,
    count(*) FILTER (value IS NULL) AS null_after
FROM cells
GROUP BY ALL
