WITH sectored AS (
    SELECT trade_date, symbol, turnover, coalesce(sector, '(unknown)') AS sector,
           sum(turnover) OVER (PARTITION BY trade_date) AS market
    FROM valid_trades LEFT JOIN instruments USING (symbol)
)
SELECT trade_date, CASE grouping(sector, symbol) WHEN 0 THEN 'symbol' WHEN 1 THEN 'sector' ELSE 'market' END AS level,
       coalesce(sector, '(all)') AS sector, coalesce(symbol, '(all)') AS symbol,
       count(*) AS trades, count(DISTINCT symbol) AS symbols, sum(turnover) AS turnover,
       sum(turnover) / max(market) AS market_share
FROM sectored
GROUP BY trade_date, ROLLUP (sectored.sector, sectored.symbol)
