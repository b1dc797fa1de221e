WITH covered AS (
    SELECT DISTINCT symbol, source, (timestamp AT TIME ZONE 'UTC')::DATE AS day
    FROM stored_bars WHERE timestamp IS NOT NULL
), calendar AS (
    SELECT DISTINCT day FROM covered WHERE source = 'alpha_vantage'
), needs AS (
    SELECT symbol, source, min(day) AS first_missing_day, count(*) AS missing_days
    FROM (SELECT symbol, source, min(day) AS since FROM covered SEMI JOIN calendar USING (day) GROUP BY ALL)
    JOIN calendar ON day > since
    ANTI JOIN covered USING (symbol, source, day)
    GROUP BY ALL
)
SELECT *, bars_to_request <= 100 AS within_reach
FROM (SELECT *, (SELECT count(*) FROM calendar WHERE day >= first_missing_day)::INT AS bars_to_request FROM needs)
