-- uses: daily_batches
SELECT * FROM daily_batches QUALIFY fetch_date = max(fetch_date) OVER (PARTITION BY symbol, timestamp, source)
