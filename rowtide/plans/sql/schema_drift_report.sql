WITH members AS (
    SELECT collection, log_ts, member.key AS field_name,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type
    FROM envelopes, json_each(envelope, '$.after') AS member
    WHERE json_type(envelope, '$.after') = 'OBJECT'
    QUALIFY member.id = max(member.id) OVER (PARTITION BY collection, seq, member.key)
)
SELECT collection, field_name, json_type, field_type IS NOT NULL AS declared,
       count(*) AS messages, min(log_ts) AS first_seen, max(log_ts) AS last_seen
FROM members LEFT JOIN declared_fields USING (collection, field_name) GROUP BY ALL
