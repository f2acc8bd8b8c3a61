SELECT *, CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END AS elements
FROM (
    SELECT frame_id, connection_id, make_timestamp(epoch_us(received_at)) AS received_at,
           CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS body
    FROM feed_frames
)
