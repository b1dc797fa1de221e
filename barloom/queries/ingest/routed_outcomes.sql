-- uses: request_outcomes
SELECT *, CASE status WHEN 'ok' THEN 'raw' ELSE 'errors' END AS zone,
       (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
       CASE status WHEN 'ok' THEN '' ELSE 'errors/' END
           || source || strftime(fetch_date, '/%Y/%m/%d/') || symbol || '.json' AS storage_key
FROM request_outcomes
WHERE status <> 'skipped'
