-- uses: daily_batches, derive_year_month
SELECT * EXCLUDE (fetch_date)
FROM (SELECT * FROM daily_batches UNION ALL SELECT *, DATE '0001-01-01' FROM derive_year_month)
QUALIFY fetch_date = max(fetch_date) OVER (PARTITION BY symbol, year, month)
