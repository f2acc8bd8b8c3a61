SELECT coalesce(sector, '(unknown)') AS sector, date_trunc('hour', trade_time) AS hour_start, count(*) AS trades,
       sum(turnover) AS turnover, max(turnover) AS largest_trade
FROM topic_trades LEFT JOIN instruments USING (symbol)
GROUP BY ALL
