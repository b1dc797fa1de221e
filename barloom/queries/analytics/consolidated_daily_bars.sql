-- uses: resample_daily_bars
SELECT symbol, day, source, open, high, low, close, volume, count(*) OVER (PARTITION BY symbol, day)::INT AS providers
FROM resample_daily_bars
WHERE source IN ('alpha_vantage', 'yahoo', 'finnhub')
QUALIFY row_number() OVER (
    PARTITION BY symbol, day ORDER BY list_position(['alpha_vantage', 'yahoo', 'finnhub'], source)) = 1
