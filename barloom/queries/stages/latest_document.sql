-- uses: standing_files
SELECT zone, source, fetch_date, symbol, write_id, written_at, payload FROM standing_files
