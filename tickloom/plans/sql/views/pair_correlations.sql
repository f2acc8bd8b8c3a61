SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM hourly_returns AS a
JOIN hourly_returns AS b ON a.hour_start = b.hour_start AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 20
