-- uses: detect_splits
SELECT symbol, timestamp, source, open / split_factor AS open, high / split_factor AS high,
       low / split_factor AS low, close / split_factor AS close,
       if(split_factor = 1, volume, try_cast(round(volume * split_factor) AS BIGINT)) AS volume, split_factor
FROM (
    SELECT *, coalesce((
        SELECT product(new_shares / old_shares) FROM detect_splits AS later
        WHERE later.symbol = bar.symbol AND later.day > (bar.timestamp AT TIME ZONE 'UTC')::DATE
    ), 1) AS split_factor
    FROM stored_bars AS bar
)
