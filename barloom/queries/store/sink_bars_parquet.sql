-- uses: derive_year_month
SELECT symbol, year, month, count(*) AS bars, count(DISTINCT source)::INT AS sources,
       count(*) - count(close) AS null_closes, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       max(ingestion_time) AS last_ingestion_time
FROM derive_year_month
GROUP BY symbol, year, month
