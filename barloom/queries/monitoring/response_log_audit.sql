-- uses: request_plan
SELECT run_id, position, source,
       CASE WHEN count(response_id) = 0 THEN 'missing'
            WHEN count(plan.symbol) = 0 THEN 'unplanned'
            WHEN bool_or(plan.symbol <> responses.symbol) THEN 'wrong_symbol'
            WHEN count(DISTINCT response_id) > 1 THEN 'retried'
            WHEN count(response_id) > 1 THEN 'redelivered' END AS finding,
       count(DISTINCT response_id) AS attempts, count(response_id) AS log_rows
FROM (SELECT * FROM request_plan WHERE selected) AS plan
FULL JOIN responses USING (run_id, position, source)
GROUP BY ALL
HAVING finding IS NOT NULL
