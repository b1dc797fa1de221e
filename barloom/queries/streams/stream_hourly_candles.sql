-- uses: latest_staged_bars
SELECT symbol, source, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       (sum(volume) FILTER (volume >= 0))::BIGINT AS volume, count(*) AS bars
FROM latest_staged_bars
WHERE timestamp IS NOT NULL
  AND len(list_filter([open, high, low, close], lambda price: isfinite(price) AND price > 0)) = 4
GROUP BY symbol, source, hour_start
