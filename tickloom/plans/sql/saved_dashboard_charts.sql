WITH tiles AS (
    SELECT symbol, last_time AS point_time, close::DOUBLE AS latest_price, volume::DOUBLE AS day_volume,
           100 * (close - lag(close) OVER days)::DOUBLE / (lag(close) OVER days)::DOUBLE AS day_change_pct
    FROM daily_bars
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY lead(close) OVER days IS NULL
),
hourly AS (
    SELECT symbol, date_trunc('hour', trade_time) AS point_time,
           last(price ORDER BY time_ms, price)::DOUBLE AS hourly_close,
           sum(turnover) / sum(volume)::DOUBLE AS hourly_vwap, sum(volume)::DOUBLE AS hourly_volume
    FROM valid_trades
    GROUP BY ALL
),
daily AS (
    SELECT symbol, trade_date::TIMESTAMP AS point_time,
           max(price)::DOUBLE AS daily_high, min(price)::DOUBLE AS daily_low, count(*)::DOUBLE AS daily_trades
    FROM valid_trades
    GROUP BY ALL
)
SELECT chart, symbol, point_time, "value"
FROM (FROM tiles UNION ALL BY NAME FROM hourly UNION ALL BY NAME FROM daily)
UNPIVOT ("value" FOR chart IN (COLUMNS(* EXCLUDE (symbol, point_time))))
