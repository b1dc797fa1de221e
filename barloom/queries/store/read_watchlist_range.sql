-- uses: derive_year_month
SELECT * FROM derive_year_month
WHERE symbol IN (SELECT symbol FROM default_symbols)
  AND timestamp >= TIMESTAMPTZ '2023-12-15 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-01-10 00:00:00+00'
