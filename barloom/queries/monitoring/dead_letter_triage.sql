-- uses: standing_files
SELECT source, fetch_date, symbol,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN starts_with(message, 'missing ') THEN 'no_credential'
            WHEN starts_with(message, 'Yahoo 429') OR http_status = 429
                 OR json_exists(doc, '$.Note') OR json_exists(doc, '$.Information') THEN 'throttled'
            WHEN json_exists(doc, '$."Error Message"') OR json_extract_string(doc, '$.s') = 'no_data'
                 OR http_status = 404 THEN 'unknown_symbol'
            WHEN json_type(doc, '$.error') = 'OBJECT' THEN 'http'
            WHEN message IS NOT NULL THEN 'message'
            ELSE 'shape' END AS cause,
       http_status
FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc,
           CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN json_extract_string(doc, '$.error') END AS message,
           CASE WHEN json_type(doc, '$.error.status') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(doc, '$.error.status') AS INT) END AS http_status
    FROM standing_files WHERE zone = 'errors'
)
