SELECT CASE WHEN regexp_full_match("timestamp", '[0-9]{13}')
            THEN make_timestamp("timestamp"::BIGINT * 1000)::DATE::VARCHAR ELSE 'unknown' END AS trade_day,
       symbol, last_price, "timestamp", volume, trade_conditions
FROM stored_trades
