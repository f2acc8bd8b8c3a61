WITH sizes AS (
    SELECT topic, "partition", count(*) AS messages, coalesce(sum(octet_length("value")), 0)::BIGINT AS value_bytes
    FROM message_objects
    GROUP BY ALL
),
top_keys AS (
    SELECT DISTINCT ON (topic, "partition") *
    FROM (SELECT topic, "partition", "key", count(*) AS uses FROM message_objects WHERE "key" IS NOT NULL GROUP BY ALL)
    ORDER BY uses DESC, "key"
),
peaks AS (
    SELECT DISTINCT ON (topic, "partition") *
    FROM (
        SELECT topic, "partition", time_bucket(INTERVAL 10 SECOND, sent_at) AS peak_start, count(*) AS peak_messages
        FROM message_objects
        GROUP BY ALL
    )
    ORDER BY peak_messages DESC, peak_start
)
SELECT topic, "partition", messages, value_bytes, messages / sum(messages) OVER (PARTITION BY topic) AS topic_share,
       decode("key") AS top_key, coalesce(uses, 0) AS top_key_messages, peak_start, peak_messages
FROM sizes JOIN peaks USING (topic, "partition") LEFT JOIN top_keys USING (topic, "partition")
