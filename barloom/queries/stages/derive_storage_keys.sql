-- uses: routed_outcomes
SELECT run_id, position, source, symbol, zone, fetch_date, storage_key FROM routed_outcomes
