WITH starts AS (
    SELECT "partition", last(next_offset ORDER BY saved_at, next_offset) AS next_offset
    FROM reader_offsets
    WHERE reader = 'ingest' AND topic = 'price'
    GROUP BY ALL
)
SELECT "partition", "offset", sent_at, symbol, last_price, "timestamp", volume, trade_conditions
FROM good_messages LEFT JOIN starts USING ("partition")
WHERE coalesce("offset" >= next_offset, true)
