SELECT *,
       price::DOUBLE * volume::DOUBLE AS turnover,
       CASE WHEN regexp_full_match(trade_conditions, '\[(''[A-Za-z0-9]+''(, ''[A-Za-z0-9]+'')*)?\]')
            THEN regexp_extract_all(trade_conditions, '[A-Za-z0-9]+') ELSE [] END AS codes
FROM typed_records
WHERE symbol NOT IN ('', 'None') AND time_ms IS NOT NULL AND price > 0 AND volume > 0
