-- uses: array_lengths
SELECT symbol, fetch_date, result_pos, time_count AS times FROM array_lengths WHERE source = 'yahoo'
