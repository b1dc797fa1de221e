-- uses: standing_documents
SELECT source, fetch_date, symbol,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type
FROM (SELECT *, json_type(CASE WHEN json_valid(payload) THEN payload END) AS kind FROM standing_documents)
