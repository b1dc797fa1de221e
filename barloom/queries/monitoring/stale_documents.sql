-- uses: standing_documents
SELECT source, symbol, min(fetch_date) AS first_date, max(fetch_date) AS last_date, count(*) AS document_count,
       bool_or(fetch_date = newest) AS ongoing
FROM (
    SELECT *, max(fetch_date) OVER (PARTITION BY source, symbol) AS newest,
           row_number() OVER (PARTITION BY source, symbol ORDER BY fetch_date)
           - row_number() OVER (PARTITION BY source, symbol, payload ORDER BY fetch_date) AS island
    FROM standing_documents
)
GROUP BY source, symbol, payload, island
HAVING count(*) >= 2
