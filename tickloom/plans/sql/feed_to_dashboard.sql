SELECT symbol, count(*) AS stored_rows, count(*) FILTER (is_valid) AS valid_rows,
       min(price) FILTER (is_valid) AS low, max(price) FILTER (is_valid) AS high,
       sum(volume) FILTER (is_valid) AS volume, max(trade_time) FILTER (is_valid) AS last_time,
       last(price ORDER BY trade_time, price) FILTER (is_valid) AS last_price
FROM feed_trades
WHERE is_subscribed
GROUP BY symbol
