WITH judged AS (
    SELECT symbol,
           epoch_ms(max(trade_time) OVER (PARTITION BY "partition" ORDER BY "offset")) - epoch_ms(trade_time)
               AS lateness
    FROM topic_trades
)
SELECT symbol, count(*) AS trades, count(*) FILTER (lateness > 0) AS late,
       count(*) FILTER (lateness > 10000) AS over_10s, count(*) FILTER (lateness > 120000) AS over_2m,
       count(*) FILTER (lateness > 3600000) AS over_1h, max(lateness) AS max_late_ms
FROM judged
GROUP BY symbol
