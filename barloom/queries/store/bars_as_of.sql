SELECT * EXCLUDE (row_id)
FROM (SELECT *, 'staged' AS origin FROM staged_bars UNION ALL SELECT 0, *, 'stored' FROM stored_bars)
WHERE ingestion_time <= TIMESTAMPTZ '2024-01-26 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY symbol, timestamp, source ORDER BY ingestion_time DESC, origin = 'staged' DESC, row_id DESC) = 1
