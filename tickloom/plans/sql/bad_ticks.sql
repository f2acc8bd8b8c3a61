WITH medians AS (
    SELECT symbol, date_trunc('hour', trade_time) AS hour_start,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM valid_trades
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT symbol, trade_time, price, volume, median_price, price::DOUBLE / median_price::DOUBLE AS ratio
FROM valid_trades JOIN medians USING (symbol)
WHERE hour_start = date_trunc('hour', trade_time) AND abs(price - median_price) * 20 > median_price
