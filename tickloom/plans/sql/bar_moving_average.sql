WITH bars AS (
    SELECT symbol, date_trunc('minute', trade_time) AS bar_start, last(price ORDER BY time_ms, price) AS close
    FROM valid_trades
    GROUP BY ALL
)
SELECT symbol, bar_start, close, (close - lag(close) OVER recent)::DECIMAL(28, 8) AS change,
       CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS average_20,
       average_20 + 2 * stddev_pop(close) OVER recent AS upper_band,
       average_20 - 2 * stddev_pop(close) OVER recent AS lower_band
FROM bars
WINDOW recent AS (PARTITION BY symbol ORDER BY bar_start ROWS 19 PRECEDING)
