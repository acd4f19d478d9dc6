SELECT
    CASE WHEN regexp_full_match(lower(entitylogicalname), '[a-z0-9_]+')
        THEN lower(entitylogicalname) ELSE '' END AS entity,
    count(*) AS messages,
    count(DISTINCT entitylogicalname) AS spellings,
    coalesce(sum(strlen(entitydata)), 0)::BIGINT AS payload_bytes
FROM crm_messages
GROUP BY ALL
