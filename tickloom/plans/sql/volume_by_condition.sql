WITH coded AS (
    SELECT symbol, volume, total, unnest(if(codes = [], ['(none)'], list_distinct(codes))) AS code
    FROM (SELECT *, sum(volume) OVER (PARTITION BY symbol) AS total FROM valid_trades)
)
SELECT symbol, code, meaning, count(*) AS trades, sum(volume) AS volume,
       sum(volume)::DOUBLE / total::DOUBLE AS volume_share
FROM coded LEFT JOIN condition_codes USING (code)
GROUP BY symbol, code, meaning, total
