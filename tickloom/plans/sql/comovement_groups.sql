WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS neighbour
    FROM pair_correlations
    WHERE correlation >= 0.6
),
reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM hourly_returns
    UNION
    SELECT reachable.symbol, neighbour FROM reachable JOIN links ON links.symbol = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reachable.symbol) AS links
FROM reachable
GROUP BY symbol
