-- uses: array_lengths
SELECT * EXCLUDE (source) FROM array_lengths WHERE source = 'yahoo'
