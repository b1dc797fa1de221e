-- uses: request_outcomes
SELECT (run_ts AT TIME ZONE 'UTC')::DATE AS run_date, symbol, source,
       count(*) AS requests, count(*) FILTER (response_id IS NULL) AS unanswered,
       max(fetched_at) FILTER (response_id IS NOT NULL) AS last_tried_at,
       first(run_id ORDER BY run_ts DESC, run_id DESC) AS last_run_id
FROM request_outcomes
WHERE NOT dry_run AND status <> 'skipped'
GROUP BY run_date, symbol, source
HAVING NOT bool_or(status = 'ok')
