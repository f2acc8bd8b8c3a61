WITH received AS (
    SELECT symbol, trade_time, price, volume, count(*) AS copies FROM feed_trades WHERE is_valid GROUP BY ALL
),
published AS (
    SELECT symbol, trade_time, price, volume, count(*) AS copies FROM topic_trades GROUP BY ALL
),
compared AS (
    SELECT symbol, trade_time, coalesce(received.copies, 0) AS f, coalesce(published.copies, 0) AS m
    FROM received FULL JOIN published USING (symbol, trade_time, price, volume)
)
SELECT symbol, trade_time::DATE AS trade_date, sum(least(f, m))::BIGINT AS "matched",
       sum(greatest(f - m, 0))::BIGINT AS feed_only, sum(greatest(m - f, 0))::BIGINT AS topic_only
FROM compared
GROUP BY ALL
