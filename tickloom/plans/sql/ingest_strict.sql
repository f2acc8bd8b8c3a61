SELECT "partition", first_bad_offset,
       count(*) FILTER (coalesce("offset" < first_bad_offset, true)) AS good_before,
       count(*) FILTER (good AND "offset" > first_bad_offset) AS good_blocked,
       count(*) FILTER (NOT good) AS bad
FROM (
    SELECT *, min("offset") FILTER (NOT good) OVER (PARTITION BY "partition") AS first_bad_offset
    FROM judged_messages
)
GROUP BY ALL
