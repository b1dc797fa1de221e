-- uses: document_bars
SELECT symbol, fetch_date, bar_pos, timestamp, source, open, high, low, close, volume
FROM document_bars WHERE source = 'finnhub'
