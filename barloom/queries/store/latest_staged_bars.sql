SELECT * EXCLUDE (row_id),
       year(timestamp AT TIME ZONE 'UTC')::INT AS year, month(timestamp AT TIME ZONE 'UTC')::INT AS month
FROM staged_bars
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp, source ORDER BY ingestion_time DESC, row_id DESC) = 1
