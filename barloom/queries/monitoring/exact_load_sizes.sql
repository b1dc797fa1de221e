SELECT source, load_date, count(*) AS row_count, count(DISTINCT (symbol, timestamp, source)) AS distinct_bars,
       count(DISTINCT symbol) AS distinct_symbols
FROM (SELECT *, (ingestion_time AT TIME ZONE 'UTC')::DATE AS load_date FROM staged_bars)
GROUP BY ROLLUP (source, load_date)
