SELECT "partition", "offset", if(sent_at < TIMESTAMP '2025-03-26', 1, 2) AS run,
       symbol, last_price, "timestamp", volume, trade_conditions
FROM good_messages
