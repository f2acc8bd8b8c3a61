SELECT *, price::DOUBLE * volume::DOUBLE AS turnover
FROM typed_messages
WHERE symbol NOT IN ('', 'None') AND trade_time IS NOT NULL AND price > 0 AND volume > 0
