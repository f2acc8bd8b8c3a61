WITH plausible AS (
    SELECT * FROM timely_trades WHERE trade_time <= sent_at + INTERVAL 2 MINUTE
)
SELECT symbol, date_trunc('minute', trade_time) AS bar_start,
       first(price ORDER BY trade_time, "partition", "offset") AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_time, "partition", "offset") AS close, sum(volume) AS volume, count(*) AS trades,
       sum(turnover) / sum(volume)::DOUBLE AS vwap
FROM plausible
WHERE date_trunc('minute', trade_time) + INTERVAL 3 MINUTE <= (SELECT max(trade_time) FROM plausible)
GROUP BY ALL
