-- uses: standing_documents
SELECT letter.* REPLACE (CASE WHEN json_valid(payload) THEN
    CASE WHEN json_type(payload, '$.error.text') = 'VARCHAR' THEN json_extract_string(payload, '$.error.text') END
END AS payload)
FROM standing_files AS letter
ANTI JOIN standing_documents USING (source, fetch_date, symbol)
WHERE letter.zone = 'errors'
