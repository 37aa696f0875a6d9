WITH objects AS (
    SELECT entity, enqueuedtime, payload FROM hub_messages
    UNION ALL
    SELECT entity, NULL, json_extract(sampletext, '$.' || entity) FROM message_samples
),
members AS (
    SELECT entity, enqueuedtime, field_name, json_type(payload, '$."' || field_name || '"') AS kind
    FROM (SELECT *, unnest(json_keys(payload)) AS field_name FROM objects)
)
SELECT entity, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(enqueuedtime) AS messages, min(enqueuedtime) AS first_seen, max(enqueuedtime) AS last_seen,
       bool_or(enqueuedtime IS NULL) AS in_sample
FROM members
GROUP BY ALL
HAVING messages > 0
