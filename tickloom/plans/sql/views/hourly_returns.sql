SELECT *
FROM (
    SELECT now.symbol, now.hour_start, ln(now.close::DOUBLE / earlier.close::DOUBLE) AS log_return
    FROM hourly_closes AS now
    JOIN hourly_closes AS earlier
      ON earlier.symbol = now.symbol AND earlier.hour_start = now.hour_start - INTERVAL 1 HOUR
)
WHERE log_return BETWEEN -0.1 AND 0.1
