-- uses: request_plan, judged_responses
SELECT plan.run_id, plan.position, plan.source, plan.symbol, plan.run_ts, runs.dry_run,
       CASE WHEN NOT selected THEN 'skipped' ELSE coalesce(answer.status, 'error') END AS status,
       CASE WHEN selected THEN answer.response_id END AS response_id,
       CASE WHEN selected THEN coalesce(answer.fetched_at, plan.run_ts) END AS fetched_at,
       CASE WHEN selected THEN coalesce(answer.payload, '{"error":"no response"}') END AS payload
FROM request_plan AS plan
JOIN fetch_runs AS runs USING (run_id)
LEFT JOIN (
    SELECT * FROM judged_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, position, source ORDER BY fetched_at DESC, response_id DESC) = 1
) AS answer USING (run_id, position, source)
