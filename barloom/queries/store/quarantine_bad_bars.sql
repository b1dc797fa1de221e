SELECT row_id, symbol, timestamp, source, open, high, low, close, volume, concat_ws(',',
    CASE WHEN timestamp IS NULL THEN 'no_time' END,
    CASE WHEN timestamp > ingestion_time THEN 'future_time' END,
    CASE WHEN present < 4 THEN 'missing_price' END,
    CASE WHEN sound < present THEN 'bad_price' END,
    CASE WHEN sound = 4 AND (high < open OR high < low OR high < close OR low > open OR low > close)
         THEN 'bad_range' END,
    CASE WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END) AS reasons
FROM (
    SELECT DISTINCT *, list_count([open, high, low, close]) AS present,
           len(list_filter([open, high, low, close], lambda price: isfinite(price) AND price > 0)) AS sound
    FROM staged_bars
)
WHERE reasons <> ''
