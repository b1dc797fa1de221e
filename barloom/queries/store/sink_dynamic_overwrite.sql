-- uses: latest_staged_bars, derive_year_month
SELECT * EXCLUDE (batch)
FROM (SELECT *, 1 AS batch FROM latest_staged_bars UNION ALL SELECT *, 0 FROM derive_year_month)
QUALIFY batch = max(batch) OVER (PARTITION BY symbol, year, month)
