SELECT symbol, source, count(timestamp) AS bars,
       count(DISTINCT (timestamp AT TIME ZONE 'UTC')::DATE) AS days_covered,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       arg_max(close, timestamp) FILTER (isfinite(close) AND close > 0) AS last_close,
       ((SELECT max(timestamp AT TIME ZONE 'UTC')::DATE FROM stored_bars)
           - max(timestamp AT TIME ZONE 'UTC')::DATE)::INT AS days_behind
FROM (SELECT DISTINCT symbol, unnest(['alpha_vantage', 'yahoo', 'finnhub']) AS source FROM stored_bars)
LEFT JOIN stored_bars USING (symbol, source)
GROUP BY symbol, source
