WITH bars AS (
    SELECT symbol, time_ms // 86400000 AS day, time_ms // 300000 AS slot,
           first(price ORDER BY time_ms, price) AS open, last(price ORDER BY time_ms, price) AS close
    FROM valid_trades
    GROUP BY ALL
),
signals AS (
    SELECT *, row_number() OVER in_day AS place, coalesce(lead(open) OVER in_day, close) AS way_out,
           place > slow AND slow * sum((close * 100000000)::HUGEINT) OVER (in_day ROWS BETWEEN fast PRECEDING AND 1 PRECEDING)
                          > fast * sum((close * 100000000)::HUGEINT) OVER (in_day ROWS BETWEEN slow PRECEDING AND 1 PRECEDING)
               AS held
    FROM bars, (VALUES (3, 12), (6, 24), (12, 48)) AS settings (fast, slow)
    WINDOW in_day AS (PARTITION BY symbol, day, fast ORDER BY slot)
),
trips AS (
    SELECT symbol, fast, first(open ORDER BY slot) AS cost, last(way_out ORDER BY slot) AS sale
    FROM (SELECT *, place - row_number() OVER (PARTITION BY symbol, day, fast ORDER BY slot) AS trip FROM signals WHERE held)
    GROUP BY symbol, fast, day, trip
)
SELECT symbol, fast, slow, count(sale) AS trips, count(*) FILTER (sale > cost) AS wins,
       coalesce(product(sale::DOUBLE / cost::DOUBLE), 1) AS growth
FROM (SELECT DISTINCT symbol, fast, slow FROM signals) LEFT JOIN trips USING (symbol, fast)
GROUP BY ALL
