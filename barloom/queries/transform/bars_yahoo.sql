-- uses: document_bars
SELECT symbol, fetch_date, result_pos, bar_pos, timestamp, source, open, high, low, close, volume
FROM document_bars WHERE source = 'yahoo'
