SELECT *, (sum(trades) OVER ())::BIGINT AS all_trades
FROM (SELECT symbol, floor(price)::DECIMAL(20, 0) AS price_level, count(*) AS trades FROM valid_trades GROUP BY ALL)
QUALIFY trades >= 0.002 * all_trades
