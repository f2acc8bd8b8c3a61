SELECT frame_id, "position", symbol, trade_time, received_at
FROM feed_trades
WHERE is_subscribed AND trade_time IS NOT NULL AND NOT EXISTS (
    FROM message_objects
    WHERE topic = 'price' AND (body ->> 'symbol') = symbol AND (body ->> 'timestamp') = time_text
      AND sent_at BETWEEN received_at AND received_at + INTERVAL 60 SECOND
)
