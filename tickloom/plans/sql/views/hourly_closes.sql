SELECT symbol, date_trunc('hour', trade_time) AS hour_start, last(price ORDER BY time_ms, price) AS close
FROM valid_trades
GROUP BY ALL
