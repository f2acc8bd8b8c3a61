WITH paired AS (
    SELECT *,
           avg(log_return) OVER (
               PARTITION BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS market
    FROM hourly_returns
)
SELECT symbol, count(*) AS hours,
       CASE WHEN min(market) < max(market) THEN regr_intercept(log_return, market) END AS alpha,
       CASE WHEN min(market) < max(market) THEN regr_slope(log_return, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(log_return) < max(log_return)
            THEN corr(log_return, market) ** 2 END AS r_squared
FROM paired
WHERE market IS NOT NULL
GROUP BY symbol
HAVING count(*) >= 20
