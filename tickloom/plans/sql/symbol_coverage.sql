WITH seen AS (
    SELECT symbol, count(*) AS row_count, max(trade_time) AS last_seen
    FROM typed_records
    WHERE symbol IS NOT NULL
    GROUP BY symbol
),
compared AS (
    SELECT symbol, row_count, last_seen,
           CASE WHEN asset_class IS NULL THEN 'unlisted' WHEN row_count IS NULL THEN 'silent' ELSE 'active' END
               AS status,
           translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM seen FULL JOIN instruments USING (symbol)
)
SELECT symbol, status, coalesce(row_count, 0) AS row_count, last_seen,
       CASE WHEN status = 'unlisted' AND tidied IN (SELECT symbol FROM instruments) THEN tidied END AS likely_symbol
FROM compared
