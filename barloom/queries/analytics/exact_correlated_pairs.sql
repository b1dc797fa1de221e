-- uses: plausible_returns
WITH kept AS (
    SELECT *, sqrt(sum(log_return * log_return) OVER (PARTITION BY symbol)) AS norm
    FROM plausible_returns
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 20 AND norm > 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
       sum(a.log_return * b.log_return) / any_value(a.norm * b.norm) AS similarity, count(*)::INT AS shared_days
FROM kept AS a
JOIN kept AS b ON a.day = b.day AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING similarity >= 0.9
