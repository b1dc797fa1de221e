WITH covered AS (
    SELECT DISTINCT symbol, source, (timestamp AT TIME ZONE 'UTC')::DATE AS day
    FROM stored_bars WHERE timestamp IS NOT NULL
), calendar AS (
    SELECT day, row_number() OVER (ORDER BY day) AS turn
    FROM (SELECT DISTINCT day FROM covered WHERE source = 'alpha_vantage')
), missed AS (
    SELECT symbol, source, day, turn - row_number() OVER (PARTITION BY symbol, source ORDER BY day) AS island
    FROM (SELECT symbol, source, min(day) AS since, max(day) AS until FROM covered GROUP BY ALL)
    JOIN calendar ON day > since AND day < until
    ANTI JOIN covered USING (symbol, source, day)
)
SELECT symbol, source, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM missed
GROUP BY symbol, source, island
