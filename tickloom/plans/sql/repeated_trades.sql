SELECT date_trunc('minute', make_timestamp("timestamp"::BIGINT * 1000)) AS minute_start,
       sum(copies)::BIGINT AS row_count, count(*) FILTER (copies > 1) AS repeated_records,
       (sum(copies) - count(*))::BIGINT AS extra_copies, max(copies) AS most_copies
FROM (
    SELECT symbol, last_price, "timestamp", volume, trade_conditions, count(*) AS copies
    FROM stored_trades
    WHERE regexp_full_match("timestamp", '[0-9]{13}')
    GROUP BY ALL
)
GROUP BY ALL
HAVING max(copies) > 1
