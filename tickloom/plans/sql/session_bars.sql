WITH judged AS (
    SELECT *,
           NOT EXISTS (FROM condition_codes WHERE list_contains(codes, code) AND NOT sets_price) AS priced,
           NOT EXISTS (FROM condition_codes WHERE list_contains(codes, code) AND NOT adds_volume) AS counted
    FROM session_trades
)
SELECT symbol, session_date, first(price ORDER BY time_ms, price) FILTER (priced) AS open,
       max(price) FILTER (priced) AS high, min(price) FILTER (priced) AS low,
       last(price ORDER BY time_ms, price) FILTER (priced) AS close,
       coalesce(sum(volume) FILTER (counted), 0) AS volume, count(*) AS trades
FROM judged
GROUP BY ALL
