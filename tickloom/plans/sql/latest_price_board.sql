SELECT symbol, last_time, close AS last_price, previous_close, (close - previous_close)::DECIMAL(28, 8) AS change,
       100 * (close - previous_close)::DOUBLE / previous_close::DOUBLE AS change_pct, volume AS day_volume
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close FROM daily_bars)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
