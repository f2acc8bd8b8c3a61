SELECT * FROM valid_trades JOIN sessions ON opens_at <= trade_time AND trade_time < closes_at
