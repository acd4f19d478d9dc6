SELECT messageid,
    count(*) AS deliveries,
    count(DISTINCT batch_id) AS batches,
    count(DISTINCT [lower(entitylogicalname), entitydata]) AS contents,
    min(msg_seq) AS first_seq,
    max(msg_seq) AS last_seq
FROM crm_messages
WHERE messageid IS NOT NULL
GROUP BY messageid
HAVING count(*) > 1
