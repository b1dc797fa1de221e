-- uses: document_bars
SELECT source, fetch_date, symbol, count(wins) AS bars, count(*) FILTER (wins) AS winning_bars,
       CASE WHEN fetch_date >= DATE '2024-02-17' THEN 'recent' WHEN bars = 0 THEN 'no_bars'
            WHEN winning_bars > 0 THEN 'needed' ELSE 'expired' END AS decision
FROM standing_documents
LEFT JOIN (
    SELECT DISTINCT source, fetch_date, symbol, timestamp,
           fetch_date = max(fetch_date) OVER (PARTITION BY source, symbol, timestamp) AS wins
    FROM document_bars
) USING (source, fetch_date, symbol)
GROUP BY source, fetch_date, symbol
