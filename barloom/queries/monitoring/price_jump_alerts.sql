-- uses: usable_closes
SELECT symbol, source, timestamp, close, prev_close, close / prev_close AS ratio,
       CASE WHEN older IS NOT NULL AND greatest(older, close) < 1.5 * least(older, close) THEN 'rebound'
            WHEN later IS NULL THEN 'unconfirmed'
            WHEN greatest(later, prev_close) < 1.5 * least(later, prev_close) THEN 'spike'
            ELSE 'shift' END AS kind
FROM (
    SELECT *, lag(close) OVER series AS prev_close, lag(close, 2) OVER series AS older, lead(close) OVER series AS later
    FROM usable_closes
    WINDOW series AS (PARTITION BY symbol, source ORDER BY timestamp)
)
WHERE greatest(close, prev_close) >= 1.5 * least(close, prev_close)
