SELECT symbol, utc AT TIME ZONE 'UTC' AS timestamp, source,
       numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close,
       try_cast(trunc(numbers[5]) AS BIGINT) AS volume,
       ingestion_time, year(utc)::INT AS year, month(utc)::INT AS month
FROM (
    SELECT symbol, source, ingestion_time,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{1,10}') THEN make_timestamp(timestamp::BIGINT * 1000000)
                WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN try_strptime(timestamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS utc,
           list_transform([open, high, low, close, volume], lambda text: CASE
               WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END) AS numbers
    FROM legacy_bars
)
WHERE symbol <> '' AND utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, utc, source
    ORDER BY ingestion_time DESC, volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST) = 1
