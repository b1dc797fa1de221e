-- uses: judged_responses
SELECT response_id, CASE status WHEN 'ok' THEN 'raw' ELSE 'errors' END AS zone, source, symbol, fetch_date,
       CASE status WHEN 'ok' THEN '' ELSE 'errors/' END
           || source || strftime(fetch_date, '/%Y/%m/%d/') || symbol || '.json' AS storage_key,
       payload
FROM judged_responses
WHERE run_id NOT IN (SELECT run_id FROM fetch_runs WHERE dry_run)
