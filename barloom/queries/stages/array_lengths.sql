-- uses: document_bars
SELECT source, symbol, fetch_date, result_pos::INT AS result_pos,
       CASE kinds[1] WHEN 'ARRAY' THEN len(t)::INT END AS time_count,
       CASE kinds[2] WHEN 'ARRAY' THEN len(o)::INT END AS open_count,
       CASE kinds[3] WHEN 'ARRAY' THEN len(h)::INT END AS high_count,
       CASE kinds[4] WHEN 'ARRAY' THEN len(l)::INT END AS low_count,
       CASE kinds[5] WHEN 'ARRAY' THEN len(c)::INT END AS close_count,
       CASE kinds[6] WHEN 'ARRAY' THEN len(v)::INT END AS volume_count
FROM quote_arrays
