WITH prints AS (
    SELECT symbol, trade_date, trade_time, max(price) AS price, sum(volume) AS volume FROM valid_trades GROUP BY ALL
),
ticks AS (
    SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY trade_time)), 0) AS tick
    FROM prints
),
sided AS (
    SELECT *, last(tick IGNORE NULLS) OVER (PARTITION BY symbol, trade_date ORDER BY trade_time) AS side FROM ticks
)
SELECT symbol, date_trunc('hour', trade_time) AS hour_start,
       coalesce(sum(volume) FILTER (side = 1), 0) AS buy_volume,
       coalesce(sum(volume) FILTER (side = -1), 0) AS sell_volume,
       coalesce(sum(volume) FILTER (side IS NULL), 0) AS unsigned_volume
FROM sided
GROUP BY ALL
