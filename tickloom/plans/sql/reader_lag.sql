WITH positions AS (
    SELECT reader, topic, "partition", last(next_offset ORDER BY saved_at, next_offset) AS next_offset
    FROM reader_offsets
    GROUP BY ALL
)
SELECT reader, topic, "partition", next_offset,
       count(*) FILTER (coalesce("offset" >= next_offset, true)) AS unread,
       min(sent_at) FILTER (coalesce("offset" >= next_offset, true)) AS oldest_unread
FROM (SELECT DISTINCT reader, topic FROM reader_offsets)
JOIN message_objects USING (topic)
LEFT JOIN positions USING (reader, topic, "partition")
GROUP BY ALL
