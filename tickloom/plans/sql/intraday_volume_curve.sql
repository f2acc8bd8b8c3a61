WITH slots AS (
    SELECT symbol, ((epoch_us(trade_time) - epoch_us(opens_at)) // 1800000000)::INTEGER AS slot,
           count(DISTINCT session_date) AS sessions, sum(volume) AS volume
    FROM session_trades
    GROUP BY ALL
)
SELECT *, sum("share") OVER (PARTITION BY symbol ORDER BY slot) AS cumulative_share
FROM (SELECT *, volume::DOUBLE / (sum(volume) OVER (PARTITION BY symbol))::DOUBLE AS "share" FROM slots)
