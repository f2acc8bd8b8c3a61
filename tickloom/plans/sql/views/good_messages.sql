SELECT "partition", "offset", sent_at, body,
       body ->> 'symbol' AS symbol, body ->> 'last_price' AS last_price, body ->> 'timestamp' AS "timestamp",
       body ->> 'volume' AS volume, body ->> 'trade_conditions' AS trade_conditions
FROM judged_messages
WHERE good
