WITH loads AS (
    SELECT *, {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume} AS content
    FROM staged_bars WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp, source, ingestion_time ORDER BY row_id DESC) = 1
), marked AS (
    SELECT *, content IS DISTINCT FROM
              lag(content) OVER (PARTITION BY symbol, timestamp, source ORDER BY ingestion_time) AS starts
    FROM loads
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY symbol, timestamp, source ORDER BY ingestion_time)::INT AS version
    FROM marked
)
SELECT symbol, timestamp, source, open, high, low, close, volume, version, min(ingestion_time) AS valid_from,
       lead(min(ingestion_time)) OVER (PARTITION BY symbol, timestamp, source ORDER BY version) AS valid_to,
       count(*) AS deliveries
FROM numbered
GROUP BY symbol, timestamp, source, open, high, low, close, volume, version
