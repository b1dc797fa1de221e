SELECT write_id, path, written_at, payload,
       CASE parts.folder WHEN '' THEN 'raw' ELSE 'errors' END AS zone,
       parts.source AS source, try_strptime(parts.day, '%Y/%m/%d')::DATE AS fetch_date, parts.symbol AS symbol
FROM (
    SELECT *, regexp_extract(
        path, '^(errors/|)(alpha_vantage|yahoo|finnhub)/([0-9]{4}/[0-9]{2}/[0-9]{2})/([^/._][^/]*)\.json$',
        ['folder', 'source', 'day', 'symbol']) AS parts
    FROM raw_files
)
WHERE parts.source <> '' AND fetch_date IS NOT NULL
