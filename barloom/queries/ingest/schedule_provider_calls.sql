-- uses: request_plan
WITH queued AS (
    SELECT *, 1000000 * row_number() OVER (PARTITION BY source ORDER BY run_ts, run_id, position) AS place
    FROM request_plan WHERE selected
), timed AS (
    SELECT *, place + max(epoch_us(run_ts) - place) OVER (PARTITION BY source ORDER BY place) AS sent FROM queued
)
SELECT run_id, position, source, symbol, make_timestamp(sent) AT TIME ZONE 'UTC' AS send_at,
       (sent - epoch_us(run_ts)) / 1000000 AS wait_seconds,
       wait_seconds > position AS held, wait_seconds > 1800 AS over_timeout
FROM timed
