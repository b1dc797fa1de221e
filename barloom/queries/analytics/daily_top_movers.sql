-- uses: daily_closes
SELECT day, CASE WHEN ratio > 1 THEN 'gainer' ELSE 'loser' END AS side,
       row_number() OVER (PARTITION BY day, ratio > 1 ORDER BY ratio * sign(1 - ratio), symbol)::INT AS rank,
       symbol, close, ratio - 1 AS simple_return
FROM (
    SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY day) AS ratio
    FROM daily_closes WHERE source = 'alpha_vantage'
)
WHERE ratio <> 1
QUALIFY rank <= 10
