-- uses: daily_closes
SELECT symbol, day, max(close) FILTER (source = 'alpha_vantage') AS alpha_close,
       max(close) FILTER (source = 'yahoo') AS yahoo_close, max(close) FILTER (source = 'finnhub') AS finnhub_close,
       count(*)::INT AS providers, median(close) AS median_close,
       CASE WHEN count(*) > 1 THEN max(close) / min(close) - 1 END AS spread
FROM daily_closes
WHERE source IN ('alpha_vantage', 'yahoo', 'finnhub')
GROUP BY symbol, day
