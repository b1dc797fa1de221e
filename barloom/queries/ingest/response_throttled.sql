SELECT response_id, run_id, position, symbol, retry_seconds, attempt,
       least(greatest(pow(2, least(attempt - 1, 20)), coalesce(retry_seconds, 0)), 300)::INT AS wait_seconds,
       fetched_at + to_seconds(wait_seconds) AS retry_at
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(retry_after, ' *[+-]?[0-9]+ *') THEN try_cast(retry_after AS INT) END
               AS retry_seconds,
           row_number() OVER (PARTITION BY run_id, position ORDER BY fetched_at, response_id)::INT AS attempt
    FROM (SELECT DISTINCT * FROM responses WHERE source = 'yahoo' AND http_status = 429 AND transport_error IS NULL)
)
