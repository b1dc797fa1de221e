-- uses: judged_responses
WITH hours AS (
    SELECT source, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(*) AS calls, count(reason) AS errors, errors > calls / 2 AS bad
    FROM judged_responses WHERE reason IS DISTINCT FROM 'no_credential'
    GROUP BY source, hour_start HAVING calls >= 5
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY hour_start)
              - row_number() OVER (PARTITION BY source, bad ORDER BY hour_start) AS island
    FROM hours
)
SELECT source, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS bad_hours, sum(calls)::BIGINT AS calls, sum(errors)::BIGINT AS errors
FROM islands WHERE bad
GROUP BY source, island
