-- uses: bars_alpha
SELECT symbol, fetch_date, count(*)::INT AS bars, min(date_key) AS first_key, max(date_key) AS last_key
FROM bars_alpha
GROUP BY symbol, fetch_date
