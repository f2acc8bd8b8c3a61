WITH frames AS (
    SELECT *,
           CASE WHEN elements IS NOT NULL THEN 'data'
                WHEN (body ->> 'type') IN ('ping', 'error') THEN body ->> 'type' ELSE 'other' END AS kind,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY connection_id ORDER BY received_at)
               AS silence_us
    FROM frame_objects
)
SELECT connection_id, min(received_at) AS first_frame, max(received_at) AS last_frame,
       count(*) FILTER (kind = 'data') AS data_frames, count(*) FILTER (kind = 'ping') AS pings,
       count(*) FILTER (kind = 'error') AS errors, count(*) FILTER (kind = 'other') AS other_frames,
       coalesce(sum(len(elements)), 0)::BIGINT AS elements, max(silence_us) // 1000 AS longest_silence_ms
FROM frames
GROUP BY connection_id
