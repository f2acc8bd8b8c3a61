WITH bucketed AS (
    SELECT symbol, trade_time, price,
           (500 * (time_ms - min(time_ms) OVER history)
                // (max(time_ms) OVER history - min(time_ms) OVER history + 1))::INTEGER AS bucket
    FROM valid_trades
    WINDOW history AS (PARTITION BY symbol)
)
SELECT DISTINCT symbol, trade_time, price, bucket
FROM bucketed
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY trade_time, price),
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY trade_time DESC, price DESC),
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY price, trade_time),
    row_number() OVER (PARTITION BY symbol, bucket ORDER BY price DESC, trade_time)
)
