-- uses: daily_returns
SELECT symbol, source, day, close,
       CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS mean_20,
       CASE WHEN count(*) OVER recent = 20 THEN min(close) OVER recent END AS min_20,
       CASE WHEN count(*) OVER recent = 20 THEN max(close) OVER recent END AS max_20,
       CASE WHEN count(log_return) OVER recent = 20 THEN stddev_samp(log_return) OVER recent END AS volatility_20
FROM daily_returns
WINDOW recent AS (PARTITION BY symbol, source ORDER BY day ROWS 19 PRECEDING)
