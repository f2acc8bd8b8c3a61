SELECT symbol, trade_date,
       (row_number() OVER (PARTITION BY symbol, trade_date ORDER BY volume DESC, time_ms, price DESC))::INTEGER
           AS place,
       trade_time, price, volume,
       volume::DOUBLE / (sum(volume) OVER (PARTITION BY symbol, trade_date))::DOUBLE AS day_share
FROM valid_trades
QUALIFY place <= 3
