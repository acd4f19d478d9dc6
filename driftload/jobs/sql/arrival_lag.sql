WITH timed AS (
    SELECT *, lower(entitylogicalname) AS entity, enqueued_at::DATE AS arrival_date,
        floor((epoch_us(enqueued_at) - epoch_us(operationcreatedon)) / 1000)::BIGINT AS lag_ms
    FROM crm_messages
    WHERE regexp_full_match(lower(entitylogicalname), '[a-z0-9_]+')
        AND operationcreatedon IS NOT NULL
), ordered AS (
    SELECT *,
        max(operationcreatedon) OVER (PARTITION BY entity, primaryentityid ORDER BY msg_seq) newest
    FROM timed
)
SELECT entity, arrival_date,
    count(*) AS messages,
    list_sort(list(lag_ms))[(count(*) * 50 + 99) // 100] AS p50_lag_ms,
    list_sort(list(lag_ms))[(count(*) * 95 + 99) // 100] AS p95_lag_ms,
    max(lag_ms) AS max_lag_ms,
    count(primaryentityid) FILTER (newest > operationcreatedon) AS out_of_order
FROM ordered
GROUP BY entity, arrival_date
