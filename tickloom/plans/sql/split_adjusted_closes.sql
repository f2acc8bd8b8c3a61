SELECT *, close::DOUBLE / factor AS adjusted_close, volume::DOUBLE * factor AS adjusted_volume
FROM (
    SELECT symbol, trade_date, close, volume,
           (SELECT coalesce(product(new_shares / old_shares), 1)
            FROM stock_splits AS splits
            WHERE splits.symbol = daily_bars.symbol AND ex_date > trade_date AND new_shares > 0 AND old_shares > 0)
               AS factor
    FROM daily_bars
)
