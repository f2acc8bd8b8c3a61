WITH blocks AS (
    SELECT * FROM valid_trades WHERE volume >= 1000
),
nearby AS (
    SELECT instants.symbol, instants.time_ms, other.price, other.time_ms - instants.time_ms AS distance
    FROM (SELECT DISTINCT symbol, time_ms FROM blocks) AS instants
    JOIN valid_trades AS other
      ON other.symbol = instants.symbol
     AND other.time_ms BETWEEN instants.time_ms - 1800000 AND instants.time_ms + 1800000
),
found AS (
    SELECT symbol, time_ms,
           last(price ORDER BY distance, price) FILTER (distance < 0) AS price_before,
           last(price ORDER BY distance, price) FILTER (distance BETWEEN 1 AND 60000) AS price_1m,
           last(price ORDER BY distance, price) FILTER (distance > 0) AS price_30m
    FROM nearby
    GROUP BY ALL
)
SELECT symbol, trade_time, price, volume, price_before, price_1m, price_30m
FROM blocks JOIN found USING (symbol, time_ms)
