WITH objects AS (
    SELECT created_at, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM landing_quotes
    WHERE json_type(document) = 'OBJECT'
)
SELECT m.key AS payload_key,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS json_type,
       count(*) AS payloads,
       count(*) / (SELECT count(*) FROM objects) AS share,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(DISTINCT created_at) AS batches
FROM objects, LATERAL json_each(document) m
GROUP BY 1, 2
