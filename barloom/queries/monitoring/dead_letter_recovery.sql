-- uses: standing_documents
SELECT source, letter.fetch_date, symbol, letter.written_at AS failed_at,
       coalesce(bool_or(good.fetch_date = letter.fetch_date), false) AS day_covered,
       min(good.written_at) FILTER (good.written_at > letter.written_at) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(letter.written_at)) / 1e6 AS recovery_seconds
FROM standing_files AS letter
LEFT JOIN standing_documents AS good USING (source, symbol)
WHERE letter.zone = 'errors'
GROUP BY source, letter.fetch_date, symbol, letter.written_at
