-- uses: run_summary, routed_outcomes
SELECT run_id, total, fetched, errors, fetched_selected,
       coalesce(raw_written, 0) AS raw_written, coalesce(dead_written, 0) AS dead_written,
       save_checkpoint AND NOT dry_run AS summary_written
FROM run_summary
JOIN fetch_runs USING (run_id)
LEFT JOIN (
    SELECT run_id, count(*) FILTER (status = 'ok') AS raw_written, count(*) FILTER (status = 'error') AS dead_written
    FROM routed_outcomes WHERE NOT dry_run GROUP BY run_id
) USING (run_id)
