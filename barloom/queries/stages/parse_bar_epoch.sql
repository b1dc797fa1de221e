-- uses: document_bars
SELECT source, time_text AS epoch, timestamp, count(*) AS bars
FROM document_bars WHERE source <> 'alpha_vantage'
GROUP BY source, time_text, timestamp
