-- uses: newest_document_bars
SELECT count(*) AS bars FROM newest_document_bars
