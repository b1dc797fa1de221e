-- uses: newest_document_bars
SELECT * EXCLUDE (fetch_date) REPLACE (TIMESTAMPTZ '2024-02-24 18:00:00+00' AS ingestion_time)
FROM newest_document_bars
