SELECT * EXCLUDE (row_id), row_id
FROM staged_bars
WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, source ORDER BY timestamp DESC, ingestion_time DESC, row_id DESC) = 1
