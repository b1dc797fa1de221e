-- uses: quote_arrays
WITH zipped AS (
    SELECT * EXCLUDE (t, o, h, l, c, v, kinds),
           unnest(range(greatest(len(t), len(o), len(h), len(l), len(c), len(v)))) AS bar_pos,
           [unnest(t), unnest(o), unnest(h), unnest(l), unnest(c), unnest(v)] AS texts
    FROM quote_arrays
    WHERE len(list_filter(kinds, lambda kind: kind = 'ARRAY')) = 6
), numbered AS (
    SELECT *, list_transform(texts, lambda text: CASE
        WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END) AS numbers
    FROM zipped
), timed AS (
    SELECT *, CASE
        WHEN source = 'alpha_vantage' THEN CASE WHEN regexp_full_match(texts[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                THEN try_strptime(texts[1], '%Y-%m-%d') END
        WHEN trunc(numbers[1]) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(trunc(numbers[1])::BIGINT * 1000000) END AS utc
    FROM numbered
)
SELECT source, fetch_date, symbol, write_id, written_at, result_pos::INT AS result_pos, bar_pos::INT AS bar_pos,
       texts[1] AS time_text, utc AT TIME ZONE 'UTC' AS timestamp, year(utc)::INT AS year, month(utc)::INT AS month,
       numbers[2] AS open, numbers[3] AS high, numbers[4] AS low, numbers[5] AS close,
       CASE WHEN regexp_full_match(texts[6], '[+-]?[0-9]+') THEN try_cast(texts[6] AS BIGINT)
            ELSE try_cast(trunc(numbers[6]) AS BIGINT) END AS volume,
       list_count(texts[2:])::INT AS value_count,
       (value_count - list_count([open, high, low, close, volume]))::INT AS unreadable
FROM timed
