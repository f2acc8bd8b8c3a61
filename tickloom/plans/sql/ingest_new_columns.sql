SELECT symbol, last_price, "timestamp", volume, trade_conditions,
       CASE WHEN sent_at >= TIMESTAMP '2025-03-26' THEN body ->> 'venue' END AS venue
FROM good_messages
