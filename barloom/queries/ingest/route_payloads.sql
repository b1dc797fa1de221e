-- uses: routed_outcomes
SELECT zone, source, fetch_date, symbol, storage_key, run_id, position, fetched_at, payload
FROM routed_outcomes
WHERE NOT dry_run
QUALIFY row_number() OVER (
    PARTITION BY zone, source, fetch_date, symbol ORDER BY fetched_at DESC, run_id DESC, position DESC) = 1
