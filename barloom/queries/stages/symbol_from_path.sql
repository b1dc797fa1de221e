-- uses: located_writes
SELECT write_id, path, zone, source, fetch_date, symbol FROM located_writes
