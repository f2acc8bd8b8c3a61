SELECT symbol, date_trunc('minute', trade_time) AS bar_start,
       first(price ORDER BY time_ms, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY time_ms, price) AS close, sum(volume) AS volume, count(*) AS trades,
       sum(turnover) / sum(volume)::DOUBLE AS vwap
FROM valid_trades
GROUP BY ALL
