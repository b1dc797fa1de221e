WITH calls AS (
    SELECT *, coalesce(fetched_at > lag(fetched_at) OVER (PARTITION BY source ORDER BY fetched_at)
                                    + INTERVAL 300 SECONDS, true) AS starts
    FROM (SELECT DISTINCT * FROM responses WHERE http_status = 429)
)
SELECT source, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS calls,
       count(DISTINCT run_id) AS runs
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY source ORDER BY fetched_at) AS burst FROM calls)
GROUP BY source, burst
