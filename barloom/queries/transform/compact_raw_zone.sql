-- uses: standing_files
SELECT zone, source, fetch_date, symbol, write_id, written_at, payload, writes, versions
FROM standing_files
JOIN (SELECT path, count(*) AS writes, count(DISTINCT payload) AS versions FROM raw_files GROUP BY path) USING (path)
