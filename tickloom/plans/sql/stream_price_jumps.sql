SELECT "partition", "offset", symbol, trade_time, price,
       lag("offset") OVER log AS previous_offset, lag(price) OVER log AS previous_price
FROM topic_trades
WINDOW log AS (PARTITION BY "partition", symbol ORDER BY "offset")
QUALIFY abs(price - previous_price) * 50 >= previous_price
