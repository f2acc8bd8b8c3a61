SELECT symbol, last_price, "timestamp", volume, trade_conditions
FROM good_messages
WHERE sent_at >= TIMESTAMP '2025-03-26'
   OR NOT coalesce(regexp_full_match("timestamp", '[0-9]{13}') AND "timestamp" < epoch_ms(TIMESTAMP '2025-03-25')::VARCHAR, false)
