-- uses: quarantine_bad_bars, consolidated_daily_bars
WITH merged AS (
    SELECT * FROM (FROM staged_bars ANTI JOIN quarantine_bad_bars USING (row_id) UNION ALL BY NAME FROM stored_bars)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, timestamp, source ORDER BY ingestion_time DESC, row_id DESC NULLS LAST) = 1
), offers AS (
    SELECT symbol, (timestamp AT TIME ZONE 'UTC')::DATE AS day, source, arg_min(open, timestamp) AS open,
           max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
           (sum(volume) FILTER (volume >= 0))::BIGINT AS volume
    FROM merged
    WHERE timestamp IS NOT NULL AND source IN ('alpha_vantage', 'yahoo', 'finnhub')
          AND len(list_filter([open, high, low, close], lambda price: isfinite(price) AND price > 0)) = 4
    GROUP BY ALL
), refreshed AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, day)::INT AS providers FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY symbol, day ORDER BY list_position(['alpha_vantage', 'yahoo', 'finnhub'], source)) = 1
)
SELECT refreshed.*, CASE WHEN earlier.symbol IS NULL THEN 'insert'
                         WHEN earlier IS NOT DISTINCT FROM refreshed THEN 'unchanged' ELSE 'update' END AS change
FROM refreshed
LEFT JOIN consolidated_daily_bars AS earlier ON earlier.symbol = refreshed.symbol AND earlier.day = refreshed.day
