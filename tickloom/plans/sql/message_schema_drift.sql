WITH fields AS (
    SELECT topic, sent_at, field,
           CASE json_type(body -> ('/' || field))
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
           END AS json_type
    FROM (SELECT *, unnest(list_distinct(json_keys(body))) AS field FROM message_objects)
)
SELECT topic, field, json_type, count(*) AS messages, min(sent_at) AS first_seen, max(sent_at) AS last_seen,
       field IN ('symbol', 'last_price', 'timestamp', 'volume', 'trade_conditions') AND json_type = 'string'
           AS expected
FROM fields
GROUP BY topic, field, json_type
