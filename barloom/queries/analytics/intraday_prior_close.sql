-- uses: usable_closes
SELECT bar.symbol, bar.timestamp, bar.close, earlier.timestamp AS prior_timestamp, earlier.close AS prior_close,
       CASE WHEN isfinite(bar.close) AND bar.close > 0 THEN bar.close / earlier.close - 1 END AS change
FROM (
    SELECT *, date_trunc('day', timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS midnight
    FROM stored_bars WHERE source = 'yahoo' AND timestamp IS NOT NULL
) AS bar
ASOF LEFT JOIN (SELECT * FROM usable_closes WHERE source = 'alpha_vantage') AS earlier
  ON bar.symbol = earlier.symbol AND bar.midnight > earlier.timestamp
