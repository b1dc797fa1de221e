SELECT *, (timestamp AT TIME ZONE 'UTC')::DATE AS day
FROM stored_bars
WHERE timestamp IS NOT NULL AND isfinite(close) AND close > 0
