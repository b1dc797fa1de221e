-- uses: document_bars
SELECT symbol, fetch_date, bar_pos, open, high, low, close, volume, unreadable
FROM document_bars WHERE source = 'finnhub'
