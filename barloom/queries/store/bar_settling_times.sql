WITH loads AS (
    SELECT *, {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume} AS content
    FROM staged_bars WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp, source, ingestion_time ORDER BY row_id DESC) = 1
), repeated AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER bar AS revised
    FROM loads
    WINDOW bar AS (PARTITION BY symbol, timestamp, source ORDER BY ingestion_time)
    QUALIFY row_number() OVER bar > 1
)
SELECT source, ((ingestion_time AT TIME ZONE 'UTC')::DATE - (timestamp AT TIME ZONE 'UTC')::DATE)::INT AS age_days,
       count(*) AS redeliveries, count(*) FILTER (revised) AS revisions, avg(revised::INT) AS revision_rate
FROM repeated
GROUP BY ALL
