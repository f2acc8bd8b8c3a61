SELECT *, make_timestamp(time_ms * 1000) AS trade_time, make_timestamp(time_ms * 1000)::DATE AS trade_date
FROM (
    SELECT symbol,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{13}') THEN try_cast("timestamp" AS BIGINT) END AS time_ms,
           try_cast(last_price AS DECIMAL(28, 8)) AS price,
           try_cast(volume AS DECIMAL(28, 8)) AS volume,
           trade_conditions
    FROM stored_trades
)
