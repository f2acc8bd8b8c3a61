WITH slots AS (
    SELECT symbol, session_date, unnest(range(opens_at, closes_at, INTERVAL 15 MINUTE)) AS slot_start
    FROM (SELECT DISTINCT symbol, session_date, opens_at, closes_at FROM session_trades)
)
SELECT slots.symbol, slots.session_date, slot_start,
       count(*) FILTER (trade_time >= slot_start) AS trades,
       coalesce(sum(volume) FILTER (trade_time >= slot_start), 0) AS volume,
       last(price ORDER BY trade_time, price) AS price, max(trade_time) AS price_time
FROM slots
LEFT JOIN session_trades AS so_far
       ON so_far.symbol = slots.symbol AND so_far.session_date = slots.session_date
      AND trade_time < slot_start + INTERVAL 15 MINUTE
GROUP BY ALL
