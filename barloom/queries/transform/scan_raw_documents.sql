-- uses: standing_documents
SELECT path, source, fetch_date, symbol, write_id, payload FROM standing_documents
