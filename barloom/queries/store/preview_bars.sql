-- uses: latest_staged_bars
SELECT * EXCLUDE (year, month), count(*) OVER () AS total_bars
FROM latest_staged_bars
ORDER BY symbol, timestamp NULLS LAST, source
LIMIT 5
