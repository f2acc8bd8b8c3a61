SELECT symbol, trade_time::DATE AS trade_date,
       first(price ORDER BY trade_time, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_time, price) AS close, sum(volume) AS volume, count(*) AS trades,
       CASE WHEN bool_and(was_stored) THEN 'kept' WHEN bool_or(was_stored) THEN 'updated' ELSE 'inserted' END
           AS outcome
FROM (
    SELECT symbol, trade_time, price, volume, true AS was_stored FROM valid_trades
    UNION ALL
    SELECT symbol, trade_time, price, volume, false FROM topic_trades
    WHERE sent_at >= TIMESTAMP '2025-03-25 17:00:00'
)
GROUP BY ALL
