-- uses: request_outcomes
SELECT run_id, position, source, symbol, status, response_id, fetched_at,
       CASE WHEN status = 'error' THEN payload END AS error
FROM request_outcomes
