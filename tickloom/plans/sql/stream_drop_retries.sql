SELECT DISTINCT ON ("partition", sent_at, body)
       "partition", sent_at, symbol, last_price, "timestamp", volume, trade_conditions
FROM good_messages
