SELECT frame_id, connection_id, received_at, "position", element ->> 's' AS symbol, element ->> 't' AS time_text,
       CASE WHEN regexp_full_match(time_text, '[0-9]{13}')
            THEN make_timestamp(try_cast(time_text AS BIGINT) * 1000) END AS trade_time,
       try_cast(element ->> 'p' AS DECIMAL(28, 8)) AS price,
       try_cast(element ->> 'v' AS DECIMAL(28, 8)) AS volume,
       symbol NOT IN ('', 'None') AND trade_time IS NOT NULL AND price > 0 AND volume > 0 AS is_valid,
       symbol IN ('AAPL', 'AMZN', 'GOOGL', 'META', 'NFLX') AS is_subscribed
FROM frame_elements
WHERE is_trade
