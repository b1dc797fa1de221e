-- uses: array_lengths
SELECT * EXCLUDE (source, result_pos) FROM array_lengths WHERE source = 'finnhub'
