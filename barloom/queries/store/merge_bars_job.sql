-- uses: latest_staged_bars, derive_year_month
SELECT * EXCLUDE (batch)
FROM (SELECT *, 1 AS batch FROM latest_staged_bars UNION ALL SELECT *, 0 FROM derive_year_month)
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp, source ORDER BY ingestion_time DESC, batch DESC) = 1
