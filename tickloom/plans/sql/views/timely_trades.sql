SELECT * FROM topic_trades WHERE sent_at <= trade_time + INTERVAL 2 MINUTE
