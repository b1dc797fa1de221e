SELECT source, (run_ts AT TIME ZONE 'UTC')::DATE AS run_date,
       list((epoch_us(fetched_at) - epoch_us(run_ts)) / 1e6) AS delays
FROM (SELECT DISTINCT * FROM responses)
JOIN fetch_runs USING (run_id)
GROUP BY ALL
