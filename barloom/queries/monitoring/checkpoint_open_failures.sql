WITH entries AS (
    SELECT path, written_at, write_id, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.per_symbol[*]') AS items
        FROM raw_files WHERE starts_with(path, 'checkpoints/checkpoint_') AND ends_with(path, '.json')
    )
), reports AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, source ORDER BY written_at, write_id, place) AS turn
    FROM (
        SELECT *, json_extract_string(item, '$.symbol') AS symbol,
               unnest(['alpha_vantage', 'yahoo', 'finnhub']) AS source,
               unnest(json_extract_string(item, ['$.alpha_status', '$.yahoo_status', '$.finnhub_status'])) AS status
        FROM entries
    )
    WHERE symbol IS NOT NULL AND status IN ('ok', 'error')
)
SELECT symbol, source, count(*) FILTER (turn > last_ok) AS failures,
       min(written_at) FILTER (turn > last_ok) AS failing_since,
       max(written_at) FILTER (turn = last_ok) AS last_ok_at, arg_max(path, turn) AS last_path
FROM (SELECT *, max(CASE status WHEN 'ok' THEN turn ELSE 0 END) OVER (PARTITION BY symbol, source) AS last_ok FROM reports)
GROUP BY symbol, source
HAVING failures > 0
