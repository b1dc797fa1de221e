-- uses: document_bars
SELECT symbol, fetch_date, time_text AS date_key, open, high, low, close, volume
FROM document_bars WHERE source = 'alpha_vantage'
