-- uses: usable_closes
SELECT symbol, source, timestamp, (sum(volume) OVER today)::BIGINT AS running_volume,
       sum((high + low + close) / 3 * volume) OVER today / nullif(sum(volume) OVER today, 0) AS vwap
FROM usable_closes
WHERE isfinite(high) AND high > 0 AND isfinite(low) AND low > 0 AND volume >= 0
WINDOW today AS (PARTITION BY symbol, source, day ORDER BY timestamp)
