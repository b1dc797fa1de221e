-- uses: usable_closes
SELECT symbol, source, day, arg_max(close, timestamp) AS close FROM usable_closes GROUP BY symbol, source, day
