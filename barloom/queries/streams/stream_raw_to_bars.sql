-- uses: document_writes as flatten_input, flat_bars
SELECT symbol, timestamp, source, open, high, low, close, volume, written_at AS ingestion_time, year, month
FROM flat_bars
QUALIFY row_number() OVER (
    PARTITION BY symbol, timestamp, source
    ORDER BY fetch_date DESC, written_at DESC, write_id DESC, result_pos DESC, bar_pos DESC) = 1
