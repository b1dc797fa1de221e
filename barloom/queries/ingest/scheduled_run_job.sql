-- uses: scheduled_documents as flatten_input, flat_bars
SELECT symbol, timestamp, source, open, high, low, close, volume,
       TIMESTAMPTZ '2024-03-05 18:00:00+00' AS ingestion_time, year, month
FROM flat_bars
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp, source ORDER BY result_pos DESC, bar_pos DESC) = 1
