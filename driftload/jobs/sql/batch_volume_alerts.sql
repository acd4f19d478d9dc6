WITH counts AS (
    SELECT batch_id, lower(entitylogicalname) AS entity, count(*) AS messages
    FROM crm_messages
    WHERE regexp_full_match(lower(entitylogicalname), '[a-z0-9_]+')
    GROUP BY ALL
), volumes AS (
    SELECT batch_id, entity, coalesce(messages, 0) AS messages
    FROM (SELECT DISTINCT batch_id FROM crm_messages)
    JOIN (SELECT entity, min(batch_id) AS first_batch FROM counts GROUP BY entity)
        ON batch_id >= first_batch
    LEFT JOIN counts USING (batch_id, entity)
), compared AS (
    SELECT *, if(count(*) OVER recent = 8, median(messages) OVER recent, NULL) AS baseline
    FROM volumes
    WINDOW recent AS (
        PARTITION BY entity ORDER BY batch_id ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
    WHEN messages > 4 * baseline THEN 'spike'
    WHEN 4 * messages < baseline THEN 'drop'
    ELSE 'none'
END AS alert
FROM compared
