-- uses: standing_documents
SELECT fetch_date, source, count(path) AS document_count
FROM (SELECT DISTINCT fetch_date, unnest(['alpha_vantage', 'yahoo', 'finnhub']) AS source FROM standing_documents)
LEFT JOIN standing_documents USING (fetch_date, source)
GROUP BY fetch_date, source
