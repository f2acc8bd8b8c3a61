WITH chosen AS (
    SELECT * FROM hourly_closes WHERE symbol IN ('AAPL', 'AMZN', 'GOOGL', 'META', 'NFLX')
),
bases AS (
    SELECT symbol, first(price ORDER BY time_ms, price) AS base FROM valid_trades GROUP BY symbol
),
rebased AS (
    SELECT hours.hour_start, symbol, 100 * arg_max(close, chosen.hour_start)::DOUBLE / base::DOUBLE AS level
    FROM (SELECT DISTINCT hour_start FROM chosen) AS hours
    JOIN chosen ON chosen.hour_start <= hours.hour_start
    JOIN bases USING (symbol)
    GROUP BY hours.hour_start, symbol, base
)
SELECT hour_start, max(level) FILTER (symbol = 'AAPL') AS aapl, max(level) FILTER (symbol = 'AMZN') AS amzn,
       max(level) FILTER (symbol = 'GOOGL') AS googl, max(level) FILTER (symbol = 'META') AS meta,
       max(level) FILTER (symbol = 'NFLX') AS nflx
FROM rebased
GROUP BY hour_start
