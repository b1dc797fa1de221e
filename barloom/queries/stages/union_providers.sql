-- uses: document_bars
SELECT symbol, timestamp, source, open, high, low, close, volume, fetch_date FROM document_bars
