WITH instants AS (
    SELECT DISTINCT symbol, session_date, unnest([opens_at, trade_time, closes_at]) AS gap_start FROM session_trades
)
SELECT *, epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
FROM (SELECT *, lead(gap_start) OVER (PARTITION BY symbol, session_date ORDER BY gap_start) AS gap_end FROM instants)
WHERE gap_end > gap_start + INTERVAL 15 MINUTE
