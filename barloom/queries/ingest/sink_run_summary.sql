-- uses: run_summary
SELECT run_id, storage_key, total, fetched, errors, fetched_selected,
       coalesce(symbols, '') AS symbols, coalesce(failed_symbols, '') AS failed_symbols
FROM run_summary
JOIN fetch_runs USING (run_id)
LEFT JOIN (
    SELECT run_id, string_agg(symbol, ',' ORDER BY position) AS symbols,
           string_agg(symbol, ',' ORDER BY position)
               FILTER ('error' IN (alpha_status, yahoo_status, finnhub_status)) AS failed_symbols
    FROM symbol_status_wide GROUP BY run_id
) USING (run_id)
WHERE save_checkpoint AND NOT dry_run
