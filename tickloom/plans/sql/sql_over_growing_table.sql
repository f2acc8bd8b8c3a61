SELECT 1 AS "refresh", symbol, count(*) AS row_count, max(trade_time) AS newest_trade
FROM typed_records
WHERE symbol IS NOT NULL AND trade_time < TIMESTAMP '2025-03-17'
GROUP BY symbol
UNION ALL
SELECT 2, symbol, count(*), max(trade_time) FROM typed_records WHERE symbol IS NOT NULL GROUP BY symbol
