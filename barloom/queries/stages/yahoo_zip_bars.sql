-- uses: document_bars
SELECT symbol, fetch_date, result_pos, bar_pos, time_text AS epoch, open, high, low, close, volume
FROM document_bars WHERE source = 'yahoo'
