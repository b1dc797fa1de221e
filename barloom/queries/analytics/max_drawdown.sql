-- uses: usable_closes
WITH troughs AS (
    SELECT symbol, source, timestamp AS trough, peak, 1 - close / peak AS depth
    FROM (SELECT *, max(close) OVER (PARTITION BY symbol, source ORDER BY timestamp) AS peak FROM usable_closes)
    QUALIFY row_number() OVER (PARTITION BY symbol, source ORDER BY depth DESC, timestamp) = 1
)
SELECT symbol, source, depth AS max_drawdown,
       min(timestamp) FILTER (depth > 0 AND close = peak) AS peak_at,
       min(trough) FILTER (depth > 0) AS trough_at,
       min(timestamp) FILTER (depth > 0 AND timestamp > trough AND close >= peak) AS recovered_at
FROM troughs
JOIN usable_closes USING (symbol, source)
GROUP BY symbol, source, depth
