WITH cells AS (
    SELECT column_name, cell,
           CASE column_name
               WHEN 'symbol' THEN regexp_full_match(cell, '[A-Z0-9.:]+')
               WHEN 'timestamp' THEN regexp_full_match(cell, '[0-9]{13}')
               WHEN 'trade_conditions' THEN regexp_full_match(cell, '\[(''[A-Za-z0-9]+''(, ''[A-Za-z0-9]+'')*)?\]')
               ELSE coalesce(try_cast(cell AS DECIMAL(28, 8)) > 0, false)
           END AS well_formed
    FROM stored_trades
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (symbol, last_price, "timestamp", volume, trade_conditions))
)
SELECT column_name, count(cells.column_name) AS row_count, row_count - count(cell) AS "nulls",
       count(*) FILTER (cell = 'None') AS none_texts, count(*) FILTER (cell = '') AS empties,
       count(*) FILTER (cell NOT IN ('', 'None') AND NOT well_formed) AS malformed,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INTEGER AS max_length
FROM (SELECT unnest(['symbol', 'last_price', 'timestamp', 'volume', 'trade_conditions']) AS column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
