-- uses: document_bars
SELECT symbol, source, count(*) AS bars FROM document_bars GROUP BY symbol, source
