-- uses: scan_raw_documents
SELECT * FROM scan_raw_documents WHERE fetch_date = DATE '2024-02-07'
