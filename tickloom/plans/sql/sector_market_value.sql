WITH members AS (
    SELECT session_date, symbol, coalesce(sector, '(unknown)') AS sector, max(trade_time) < opens_at AS stale,
           last(price ORDER BY time_ms, price)::DOUBLE * shares_outstanding AS worth
    FROM valid_trades JOIN instruments USING (symbol) JOIN sessions ON trade_time <= closes_at
    WHERE shares_outstanding > 0
    GROUP BY session_date, opens_at, symbol, sector, shares_outstanding
)
SELECT session_date, sector, count(*) AS members, count(*) FILTER (stale) AS stale_members,
       sum(worth) AS market_value, max(worth) / sum(worth) AS top_weight
FROM members
GROUP BY ALL
