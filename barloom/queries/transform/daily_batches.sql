-- uses: document_bars
SELECT symbol, timestamp, source, open, high, low, close, volume,
       (fetch_date + INTERVAL 18 HOURS) AT TIME ZONE 'UTC' AS ingestion_time, year, month, fetch_date
FROM document_bars
QUALIFY row_number() OVER (
    PARTITION BY fetch_date, symbol, timestamp, source ORDER BY result_pos DESC, bar_pos DESC) = 1
