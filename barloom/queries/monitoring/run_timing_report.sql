SELECT run_id, count(response_id) AS calls,
       calls - count(DISTINCT (position, source)) FILTER (response_id IS NOT NULL) AS retries,
       max(fetched_at) AS finished_at, (epoch_us(finished_at) - epoch_us(run_ts)) / 1e6 AS duration_seconds,
       coalesce(duration_seconds > 1800, false) AS over_timeout, count(*) FILTER (pause < 1000000) AS fast_calls
FROM fetch_runs
LEFT JOIN (
    SELECT *, epoch_us(fetched_at)
              - epoch_us(lag(fetched_at) OVER (PARTITION BY run_id, source ORDER BY fetched_at, response_id)) AS pause
    FROM (SELECT DISTINCT * FROM responses)
) USING (run_id)
GROUP BY run_id, run_ts
