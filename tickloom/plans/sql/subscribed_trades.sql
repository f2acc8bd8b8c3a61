WITH requests AS (
    SELECT request_id, connection_id, make_timestamp(epoch_us(sent_at)) AS sent_at,
           try(payload ->> 'symbol') AS symbol, try(payload ->> 'type') AS kind
    FROM feed_requests
    WHERE try(json_type(payload, '$.symbol')) = 'VARCHAR' AND kind IN ('subscribe', 'unsubscribe')
)
SELECT frame_id, "position", symbol, last(request_id ORDER BY sent_at, request_id) AS request_id
FROM feed_trades JOIN requests USING (connection_id, symbol)
WHERE sent_at <= received_at
GROUP BY ALL
HAVING last(kind ORDER BY sent_at, requests.request_id) = 'subscribe'
