WITH dated AS (
    SELECT symbol, is_before,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{13}')
                THEN make_timestamp("timestamp"::BIGINT * 1000)::DATE::VARCHAR ELSE 'unknown' END AS trade_day,
           is_before <> (trade_day IN ('2025-03-24', '2025-03-25')) AS is_after
    FROM (
        SELECT symbol, "timestamp", true AS is_before FROM stored_trades
        UNION ALL
        SELECT symbol, "timestamp", false FROM good_messages
    )
)
SELECT trade_day, count(*) FILTER (is_before) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       count(DISTINCT symbol) FILTER (is_before) AS symbols_before,
       count(DISTINCT symbol) FILTER (is_after) AS symbols_after
FROM dated
WHERE is_before OR is_after
GROUP BY trade_day
