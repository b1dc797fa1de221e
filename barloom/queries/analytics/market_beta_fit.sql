-- uses: plausible_returns
SELECT symbol, count(*) AS observations,
       CASE WHEN min(market) < max(market) THEN covar_pop(log_return, market) / var_pop(market) END AS beta,
       avg(log_return) - beta * avg(market) AS intercept,
       CASE WHEN min(market) < max(market) AND min(log_return) < max(log_return)
            THEN corr(log_return, market) ** 2 END AS r_squared
FROM (SELECT *, avg(log_return) OVER (PARTITION BY day) AS market FROM plausible_returns)
GROUP BY symbol
HAVING count(*) >= 20
