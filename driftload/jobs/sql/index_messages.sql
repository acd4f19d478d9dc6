SELECT msg_seq, entitylogicalname,
    row_number() OVER (ORDER BY entitylogicalname NULLS FIRST, msg_seq) AS columnindex
FROM crm_messages
