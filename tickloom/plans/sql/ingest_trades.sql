SELECT symbol, last_price, "timestamp", volume, trade_conditions FROM good_messages
