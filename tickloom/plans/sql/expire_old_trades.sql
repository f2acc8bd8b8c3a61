SELECT symbol, trade_date, if(trade_date < DATE '2025-03-17', 'archive', 'live') AS tier,
       if(tier = 'archive', count(DISTINCT date_trunc('hour', trade_time)), count(*)) AS rows_kept,
       count(*) AS trades, sum(volume) AS volume
FROM valid_trades
GROUP BY symbol, trade_date
