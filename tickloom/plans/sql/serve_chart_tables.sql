SELECT refresh, table_name, symbol, make_timestamp(epoch_ms(trade_time) // width * width * 1000) AS period_start,
       last(price ORDER BY trade_time, price) AS price, sum(volume) AS volume
FROM topic_trades,
     (VALUES (1), (2)) AS refreshes (refresh),
     (VALUES ('chart_hourly', 3600000), ('chart_daily', 86400000)) AS charts (table_name, width)
WHERE refresh = 2 OR sent_at < TIMESTAMP '2025-03-25 17:30'
GROUP BY ALL
