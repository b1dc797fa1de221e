-- uses: judged_responses
WITH days AS (
    SELECT symbol, source, fetch_date, count(*) AS calls, bool_and(status = 'error') AS failed
    FROM judged_responses GROUP BY symbol, source, fetch_date
), islands AS (
    SELECT *, max(fetch_date) OVER (PARTITION BY symbol, source) AS last_tried,
           row_number() OVER (PARTITION BY symbol, source ORDER BY fetch_date)
           - row_number() OVER (PARTITION BY symbol, source, failed ORDER BY fetch_date) AS island
    FROM days
)
SELECT symbol, source, min(fetch_date) AS first_day, max(fetch_date) AS last_day, count(*) AS failed_days,
       sum(calls)::BIGINT AS calls, bool_or(fetch_date = last_tried) AS ongoing
FROM islands WHERE failed
GROUP BY symbol, source, island
HAVING count(*) >= 3
