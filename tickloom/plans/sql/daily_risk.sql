WITH bars AS (
    SELECT symbol, trade_date, time_ms // 300000 AS slot, last(price ORDER BY time_ms, price)::DOUBLE AS close
    FROM valid_trades
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(close) OVER today AS previous, max(close) OVER today AS peak
    FROM bars
    WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY slot)
)
SELECT symbol, trade_date, count(*) AS bars, sqrt(sum(ln(close / previous) ** 2)) AS realized_volatility,
       max(1 - close / peak) AS max_drawdown
FROM steps
GROUP BY ALL
