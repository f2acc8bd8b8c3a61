SELECT topic, "partition", "offset" + 1 AS first_missing, lead("offset") OVER log - 1 AS last_missing,
       lead("offset") OVER log - "offset" - 1 AS missing, sent_at AS sent_before, lead(sent_at) OVER log AS sent_after
FROM message_objects
WINDOW log AS (PARTITION BY topic, "partition" ORDER BY "offset")
QUALIFY missing > 0
