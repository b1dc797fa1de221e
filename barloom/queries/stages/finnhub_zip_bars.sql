-- uses: document_bars
SELECT symbol, fetch_date, bar_pos, time_text AS epoch, open, high, low, close, volume
FROM document_bars WHERE source = 'finnhub'
