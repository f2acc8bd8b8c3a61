WITH moves AS (
    SELECT *, if(close > open, 'gainer', 'loser') AS side,
           (open * 100000000)::HUGEINT AS open_units, (abs(close - open) * 100000000)::HUGEINT AS moved_units,
           (moved_units * 10000000 // open_units + 5) // 10 AS ten_thousandths
    FROM daily_bars
)
SELECT trade_date, side,
       (row_number() OVER (PARTITION BY trade_date, side ORDER BY ten_thousandths DESC, symbol))::INTEGER AS place,
       symbol, issuer, open, close,
       ((sign(close - open) * ten_thousandths)::DECIMAL(38, 0) * 0.0001)::DECIMAL(38, 4) AS change_pct
FROM moves LEFT JOIN instruments USING (symbol)
WHERE ten_thousandths > 0
QUALIFY place <= 10
