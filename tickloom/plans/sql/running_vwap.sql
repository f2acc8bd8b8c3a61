SELECT symbol, trade_time, price, volume, sum(volume) OVER today AS day_volume,
       sum(turnover) OVER today / (sum(volume) OVER today)::DOUBLE AS day_vwap,
       sum(turnover) OVER recent / (sum(volume) OVER recent)::DOUBLE AS recent_vwap
FROM valid_trades
WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY time_ms),
       recent AS (PARTITION BY symbol ORDER BY time_ms RANGE 299999 PRECEDING)
