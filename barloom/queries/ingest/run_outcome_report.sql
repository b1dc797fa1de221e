-- uses: request_outcomes, run_summary
SELECT run_id, position, symbol, dry_run, total, fetched, errors, alpha_outcome, yahoo_outcome, finnhub_outcome
FROM run_summary
JOIN fetch_runs USING (run_id)
LEFT JOIN (
    SELECT run_id, position, symbol,
           max(outcome) FILTER (source = 'alpha_vantage') AS alpha_outcome,
           max(outcome) FILTER (source = 'yahoo') AS yahoo_outcome,
           max(outcome) FILTER (source = 'finnhub') AS finnhub_outcome
    FROM (
        SELECT request.*, if(request.status = 'error', coalesce(reason, 'no_response'), request.status) AS outcome
        FROM request_outcomes AS request LEFT JOIN judged_responses USING (response_id)
    )
    GROUP BY ALL
) USING (run_id)
