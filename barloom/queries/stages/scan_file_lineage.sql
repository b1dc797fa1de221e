-- uses: newest_document_bars
SELECT symbol, timestamp, source, open, high, low, close, volume, path
FROM newest_document_bars
JOIN standing_documents USING (source, fetch_date, symbol)
