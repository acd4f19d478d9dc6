WITH judged AS (
    SELECT msg_seq, CASE
        WHEN messageid IS NULL THEN 'Missing message id'
        WHEN eventtype = 'Delete' THEN 'Delete event'
    END AS reason
    FROM crm_messages
)
SELECT msg_seq, if(reason IS NULL, 'kept', 'quarantine') AS destination, reason FROM judged
