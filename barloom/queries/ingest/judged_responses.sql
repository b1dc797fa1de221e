SELECT *, CASE WHEN reason IS NULL THEN 'ok' ELSE 'error' END AS status
FROM (
    SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
           CASE WHEN NOT has_credential AND source <> 'yahoo' THEN 'no_credential'
                WHEN transport_error IS NOT NULL THEN 'transport'
                WHEN source <> 'alpha_vantage' AND http_status IS DISTINCT FROM 200 THEN 'http'
                WHEN doc IS NULL THEN 'not_json'
                WHEN source = 'alpha_vantage' AND json_exists(doc, '$."Time Series (Daily)"') THEN NULL
                WHEN source = 'yahoo' AND json_exists(doc, '$.chart.result') THEN NULL
                WHEN source = 'finnhub' AND json_extract_string(doc, '$.s') = 'ok' THEN NULL
                ELSE 'shape'
           END AS reason,
           CASE WHEN NOT has_credential AND source = 'alpha_vantage' THEN '{"error":"missing ALPHA_VANTAGE_API_KEY"}'
                WHEN NOT has_credential AND source = 'finnhub' THEN '{"error":"missing FINNHUB_API_KEY"}'
                WHEN transport_error IS NOT NULL THEN json_object('error', transport_error)::VARCHAR
                WHEN source = 'yahoo' AND http_status = 429 THEN json_object(
                    'error', 'Yahoo 429: retry-after=' || coalesce(retry_after, 'None') || ' text=' || text)::VARCHAR
                WHEN source = 'alpha_vantage' AND doc IS NULL THEN json_object('error', text)::VARCHAR
                WHEN source IN ('yahoo', 'finnhub')
                     AND (http_status IS DISTINCT FROM 200 OR doc IS NULL
                          OR (source = 'yahoo' AND json_type(doc) = 'NULL'))
                THEN json_object('error', json_object('status', http_status, 'text', text))::VARCHAR
                ELSE text
           END AS payload
    FROM (
        SELECT DISTINCT *, coalesce(body, '') AS text, CASE WHEN json_valid(body) THEN body END AS doc
        FROM responses
    )
)
