WITH marked AS (
    SELECT *, min("position") FILTER (NOT is_trade) OVER (PARTITION BY frame_id) AS first_bad FROM frame_elements
)
SELECT frame_id,
       bool_or(elements IS NULL OR first_bad IS NOT NULL) AS failed,
       count(*) FILTER (is_trade AND coalesce("position" < first_bad, true)) AS published,
       count(*) FILTER (is_trade AND "position" > first_bad) AS lost
FROM frame_objects LEFT JOIN marked USING (frame_id)
GROUP BY frame_id
