WITH marked AS (
    SELECT *, trade_time > lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time) + INTERVAL 30 SECOND AS starts
    FROM timely_trades
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY trade_time) AS burst FROM marked
)
SELECT symbol, min(trade_time) AS first_trade, max(trade_time) AS last_trade, count(*) AS trades,
       sum(volume) AS volume, min(price) AS low, max(price) AS high
FROM numbered
GROUP BY symbol, burst
