SELECT symbol, trade_date,
       first(price ORDER BY time_ms, price) AS open, last(price ORDER BY time_ms, price) AS close,
       max(trade_time) AS last_time, sum(volume) AS volume
FROM valid_trades
GROUP BY ALL
