SELECT symbol, trade_time, price, volume, trade_conditions
FROM valid_trades
WHERE symbol = 'AAPL' AND trade_time >= TIMESTAMP '2025-03-10' AND trade_time < TIMESTAMP '2025-03-12'
