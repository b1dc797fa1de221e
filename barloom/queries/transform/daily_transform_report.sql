-- uses: daily_bars_job
SELECT *, count(*) OVER () AS total_bars FROM daily_bars_job ORDER BY symbol, timestamp NULLS LAST, source LIMIT 5
