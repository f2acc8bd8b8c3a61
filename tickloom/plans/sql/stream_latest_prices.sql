SELECT symbol, trade_time, price, volume, "partition", "offset", count(*) OVER (PARTITION BY symbol) AS trades
FROM topic_trades
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_time DESC, "partition" DESC, "offset" DESC) = 1
