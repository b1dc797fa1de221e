-- uses: daily_closes
SELECT *, lag(day) OVER series AS prev_day, close / lag(close) OVER series - 1 AS simple_return,
       ln(close / lag(close) OVER series) AS log_return, close / first(close) OVER series AS growth
FROM daily_closes
WINDOW series AS (PARTITION BY symbol, source ORDER BY day)
