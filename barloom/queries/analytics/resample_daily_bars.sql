-- uses: usable_bars
SELECT symbol, source, day, arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, timestamp) AS close, (sum(volume) FILTER (volume >= 0))::BIGINT AS volume, count(*) AS bars
FROM usable_bars
GROUP BY symbol, source, day
