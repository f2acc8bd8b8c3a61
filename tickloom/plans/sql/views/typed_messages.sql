SELECT "partition", "offset", sent_at, symbol, trade_conditions,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{13}')
            THEN make_timestamp(try_cast("timestamp" AS BIGINT) * 1000) END AS trade_time,
       try_cast(last_price AS DECIMAL(28, 8)) AS price,
       try_cast(volume AS DECIMAL(28, 8)) AS volume
FROM good_messages
