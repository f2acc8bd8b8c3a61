SELECT "partition", "offset", nullif(nullif(symbol, ''), 'None') AS symbol,
       trade_time, trade_time::DATE AS trade_date, price, volume,
       CASE WHEN regexp_full_match(trade_conditions, '\[(''[A-Za-z0-9]+''(, ''[A-Za-z0-9]+'')*)?\]')
            THEN regexp_extract_all(trade_conditions, '[A-Za-z0-9]+') END AS conditions
FROM typed_messages
