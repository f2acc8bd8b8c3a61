WITH sent AS (
    SELECT symbol, last_price, "timestamp", volume, trade_conditions FROM good_messages
),
placed AS (
    SELECT "timestamp", 'both' AS place FROM (FROM sent INTERSECT ALL FROM stored_trades)
    UNION ALL
    SELECT "timestamp", 'topic' FROM (FROM sent EXCEPT ALL FROM stored_trades)
    UNION ALL
    SELECT "timestamp", 'table' FROM (FROM stored_trades EXCEPT ALL FROM sent)
)
SELECT CASE WHEN regexp_full_match("timestamp", '[0-9]{13}')
            THEN make_timestamp("timestamp"::BIGINT * 1000)::DATE::VARCHAR ELSE 'unknown' END AS trade_day,
       count(*) FILTER (place = 'both') AS "matched", count(*) FILTER (place = 'topic') AS topic_only,
       count(*) FILTER (place = 'table') AS table_only
FROM placed
GROUP BY trade_day
HAVING "matched" + topic_only > 0
