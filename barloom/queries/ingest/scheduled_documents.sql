-- uses: routed_outcomes
SELECT source, fetch_date, symbol, response_id AS write_id, fetched_at AS written_at, payload
FROM routed_outcomes
WHERE status = 'ok' AND NOT dry_run
  AND fetch_date = DATE '2024-03-05' AND (run_ts AT TIME ZONE 'UTC')::DATE = DATE '2024-03-05'
  AND run_id NOT IN (SELECT run_id FROM responses WHERE NOT has_credential AND source IN ('alpha_vantage', 'finnhub'))
QUALIFY row_number() OVER (PARTITION BY source, symbol ORDER BY fetched_at DESC, run_id DESC, position DESC) = 1
