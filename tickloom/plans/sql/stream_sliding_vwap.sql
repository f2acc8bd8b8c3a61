SELECT symbol, date_trunc('minute', trade_time) - to_minutes(back) AS window_start, count(*) AS trades,
       sum(volume) AS volume, sum(turnover) / sum(volume)::DOUBLE AS vwap
FROM (SELECT *, unnest(range(5)) AS back FROM timely_trades)
GROUP BY ALL
