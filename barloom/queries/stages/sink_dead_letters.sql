-- uses: routed_outcomes
SELECT source, fetch_date, symbol, storage_key, run_id, position, response_id, fetched_at, payload
FROM routed_outcomes WHERE NOT dry_run AND status = 'error'
