-- uses: daily_batches
SELECT * EXCLUDE (fetch_date) FROM daily_batches WHERE fetch_date = DATE '2024-02-07'
