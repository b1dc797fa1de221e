-- uses: request_plan
SELECT run_id, count(position) AS expected, count(answered_at) AS answered,
       CASE WHEN answered = expected THEN 'complete' WHEN answered = 0 THEN 'waiting' ELSE 'partial' END AS state,
       CASE WHEN answered = expected THEN max(answered_at) END AS completed_at
FROM fetch_runs
LEFT JOIN (SELECT * FROM request_plan WHERE selected) USING (run_id)
LEFT JOIN (SELECT run_id, position, source, min(fetched_at) AS answered_at FROM responses GROUP BY ALL)
    USING (run_id, position, source)
GROUP BY run_id
